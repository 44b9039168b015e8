WITH RECURSIVE v AS (SELECT vehicle_id, lower(strip_accents(reg_no)) AS r, lower(strip_accents(vin)) AS n FROM vehicles),
links AS (
  SELECT a.vehicle_id AS a, b.vehicle_id AS b FROM v a JOIN v b ON a.r = b.r AND trim(a.r) <> ''
  UNION SELECT a.vehicle_id, b.vehicle_id FROM v a JOIN v b ON a.n = b.n AND trim(a.n) <> ''
),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
merged AS (SELECT a AS vehicle_id, min(b) AS kept_id FROM reach GROUP BY a HAVING min(b) < a)
SELECT vehicle_id, kept_id,
       (SELECT count(*) FROM service_records s WHERE s.vehicle_id = m.vehicle_id) AS visits,
       (SELECT count(*) FROM payments p WHERE p.vehicle_id = m.vehicle_id) AS invoices,
       (SELECT count(*) FROM part_usage u WHERE u.vehicle_id = m.vehicle_id) AS usages
FROM merged m
