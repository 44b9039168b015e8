WITH invoiced AS (
    SELECT p.*,
           CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2)) AS total
    FROM payments p LEFT JOIN service_records r ON p.record_id = r.record_id
)
SELECT CAST(sum(total) AS DECIMAL(20,2)) AS total_sales FROM invoiced WHERE month(payment_date) = 12
