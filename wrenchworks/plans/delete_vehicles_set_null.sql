WITH doomed AS (SELECT vehicle_id FROM vehicles WHERE reg_no IS NULL)
SELECT 'vehicles' AS table_name, count(*) FILTER (WHERE reg_no IS NOT NULL) AS row_count,
       count(*) FILTER (WHERE reg_no IS NULL) AS nulled_count FROM vehicles
UNION ALL
SELECT 'service_records', count(*), count(*) FILTER (WHERE vehicle_id IN (SELECT vehicle_id FROM doomed)) FROM service_records
UNION ALL
SELECT 'payments', count(*), count(*) FILTER (WHERE vehicle_id IN (SELECT vehicle_id FROM doomed)) FROM payments
UNION ALL
SELECT 'part_usage', count(*), count(*) FILTER (WHERE vehicle_id IN (SELECT vehicle_id FROM doomed)) FROM part_usage
