WITH invoiced AS (
    SELECT p.*,
           CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2)) AS total
    FROM payments p LEFT JOIN service_records r ON p.record_id = r.record_id
)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, upper(trim(payment_status)) AS status,
       count(*) AS invoices, CAST(sum(total) AS DECIMAL(20,2)) AS total
FROM invoiced WHERE payment_date IS NOT NULL
GROUP BY CAST(date_trunc('month', payment_date) AS DATE), upper(trim(payment_status))
