WITH invoiced AS (
    SELECT p.*,
           CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2)) AS total
    FROM payments p LEFT JOIN service_records r ON p.record_id = r.record_id
)
SELECT CASE WHEN count(total) = 0 THEN NULL ELSE CAST((CASE WHEN sum(CAST(total * 100 AS HUGEINT)) >= 0 THEN (sum(CAST(total * 100 AS HUGEINT)) * 20000 + count(total)) // (2 * count(total)) ELSE -((-sum(CAST(total * 100 AS HUGEINT)) * 20000 + count(total)) // (2 * count(total))) END) * 0.000001 AS DECIMAL(20,6)) END AS avg_bill_amount FROM invoiced
