WITH r AS (
  SELECT *, loaded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS fresh,
         coalesce(length(service_type), 0) <= 100 AND coalesce(length(customer_requirements), 0) <= 100
         AND coalesce(length(description), 0) <= 100
         AND (time IS NULL OR regexp_full_match(time, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
         AND (vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM vehicles))
         AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM workshop_customers)) AS fine
  FROM service_records
), visits AS (SELECT record_id FROM r WHERE NOT fresh OR fine),
p AS (
  SELECT loaded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS fresh,
         invoice_id IS NOT NULL AND length(invoice_id) <= 25 AND coalesce(length(mode_of_payment), 0) <= 50
         AND (payment_status IS NULL OR upper(payment_status) IN ('PAID', 'PENDING'))
         AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM workshop_customers))
         AND (vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM vehicles))
         AND (record_id IS NULL OR record_id IN (FROM visits)) AS fine
  FROM payments
), u AS (
  SELECT part_id, loaded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS fresh,
         (record_id IS NULL OR record_id IN (FROM visits)) AND (vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM vehicles))
         AND (team_id IS NULL OR team_id IN (SELECT team_id FROM teams))
         AND (part_id IS NULL OR part_id IN (SELECT part_id FROM spare_parts)) AS fine
  FROM part_usage
), loaded AS (
  SELECT 'service_records' AS table_name, fresh, fine FROM r UNION ALL SELECT 'payments', fresh, fine FROM p UNION ALL SELECT 'part_usage', fresh, fine FROM u
)
SELECT table_name, count(*) FILTER (NOT fresh) AS stored, count(*) FILTER (fresh AND fine) AS added,
       count(*) FILTER (fresh AND NOT fine) AS rejected, 0 AS updated
FROM loaded GROUP BY table_name
UNION ALL SELECT 'vehicles', (SELECT count(*) FROM vehicles), 0, 0, count(DISTINCT vehicle_id) FROM r WHERE fresh AND fine
UNION ALL SELECT 'spare_parts', (SELECT count(*) FROM spare_parts), 0, 0, count(DISTINCT part_id) FROM u WHERE fresh AND fine
