WITH r AS (
  SELECT *, loaded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS fresh,
         coalesce(length(service_type), 0) <= 100 AND coalesce(length(customer_requirements), 0) <= 100
         AND coalesce(length(description), 0) <= 100
         AND (time IS NULL OR regexp_full_match(time, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
         AND (vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM vehicles))
         AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM workshop_customers)) AS fine
  FROM service_records
), kept AS (SELECT vehicle_id, count(*) FILTER (fresh) AS added, max(delivery_date) AS last FROM r WHERE NOT fresh OR fine GROUP BY 1)
SELECT v.vehicle_id, coalesce(added, 0) AS new_visits, CASE WHEN added > 0 THEN last ELSE prev_service END AS prev_service
FROM vehicles v LEFT JOIN kept USING (vehicle_id)
