WITH fitted AS (
  SELECT DISTINCT u.part_id, u.vehicle_id, s.date FROM part_usage u JOIN service_records s USING (record_id)
  WHERE u.quantity > 0 AND u.part_id IS NOT NULL AND u.vehicle_id IS NOT NULL AND s.date < DATE '2025-01-01'
), lives AS (
  SELECT part_id, lead(date) OVER (PARTITION BY part_id, vehicle_id ORDER BY date) AS again, coalesce(again, DATE '2025-01-01') - date AS days FROM fitted
), steps AS (
  SELECT r.part_id, r.days, 1 - r.n / (SELECT count(*) FROM lives l WHERE l.part_id = r.part_id AND l.days >= r.days) AS lasting
  FROM (SELECT part_id, days, count(*)::DOUBLE AS n FROM lives WHERE again IS NOT NULL GROUP BY ALL) r
), shares AS (
  SELECT part_id, product(lasting) FILTER (days <= 90) AS a, product(lasting) FILTER (days <= 365) AS b FROM steps GROUP BY part_id
)
SELECT part_id, count(*) AS fitted, count(again) AS replaced, coalesce(any_value(a), 1) AS lasting_90, coalesce(any_value(b), 1) AS lasting_365
FROM lives LEFT JOIN shares USING (part_id) GROUP BY part_id
