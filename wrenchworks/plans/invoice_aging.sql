WITH p AS (
  SELECT p.customer_id, DATE '2025-01-01' - p.payment_date AS age,
    round(1.18 * r.service_cost + 1.18 * r.material_cost, 2) AS total
  FROM payments p LEFT JOIN service_records r USING (record_id)
  WHERE upper(p.payment_status) = 'PENDING'
), owed AS (
  SELECT customer_id, count(*) AS invoices, sum(total) FILTER (age <= 30) AS a, sum(total) FILTER (age BETWEEN 31 AND 60) AS b,
    sum(total) FILTER (age BETWEEN 61 AND 90) AS c, sum(total) FILTER (age > 90) AS d, sum(total) FILTER (age IS NULL) AS e
  FROM p GROUP BY customer_id
)
SELECT o.customer_id, w.customer_name, w.contact_number, invoices, a, b, c, d, e
FROM owed o LEFT JOIN workshop_customers w ON o.customer_id = w.customer_id
