WITH uses AS (
  SELECT record_id, part_id, sum(quantity)::BIGINT AS quantity FROM part_usage WHERE part_id IS NOT NULL GROUP BY ALL
), parts AS (SELECT record_id, list((part_id, quantity) ORDER BY part_id) AS parts FROM uses GROUP BY 1),
teams AS (SELECT record_id, list(DISTINCT team_id ORDER BY team_id) FILTER (team_id IS NOT NULL) AS teams FROM part_usage GROUP BY 1),
paid AS (
  SELECT record_id, count(*) AS invoices, sum(total) AS invoiced, sum(total) FILTER (upper(payment_status) = 'PENDING') AS pending
  FROM (SELECT p.*, round(1.18 * service_cost + 1.18 * material_cost, 2) AS total FROM payments p JOIN service_records r USING (record_id)) GROUP BY 1
)
SELECT r.record_id, r.date, r.vehicle_id, r.customer_id, v.model, service_cost + material_cost AS cost,
       coalesce(teams, []) AS teams, coalesce(parts, []) AS parts, coalesce(invoices, 0) AS invoices, invoiced, pending
FROM service_records r LEFT JOIN vehicles v USING (vehicle_id) LEFT JOIN parts USING (record_id) LEFT JOIN teams USING (record_id) LEFT JOIN paid USING (record_id)
