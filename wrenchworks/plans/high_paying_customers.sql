WITH invoiced AS (
    SELECT p.*,
           CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2)) AS total
    FROM payments p LEFT JOIN service_records r ON p.record_id = r.record_id
)
SELECT customer_id, customer_name FROM workshop_customers
WHERE customer_id IN (
    SELECT customer_id FROM invoiced
    WHERE total * (SELECT count(total) FROM invoiced) > (SELECT sum(total) FROM invoiced)
)
