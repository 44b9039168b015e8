WITH invoiced AS (
    SELECT p.*,
           CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2)) AS total
    FROM payments p LEFT JOIN service_records r ON p.record_id = r.record_id
)
SELECT c.customer_id,
       (SELECT count(*) FROM vehicles v WHERE v.customer_id = c.customer_id) AS vehicle_count,
       (SELECT count(*) FROM service_records r WHERE r.customer_id = c.customer_id) AS visit_count,
       (SELECT CAST(sum(r.service_cost + r.material_cost) AS DECIMAL(20,2)) FROM service_records r
         WHERE r.customer_id = c.customer_id) AS total_cost,
       (SELECT CAST(sum(i.total) AS DECIMAL(20,2)) FROM invoiced i WHERE i.customer_id = c.customer_id) AS total_invoiced,
       (SELECT CAST(sum(i.total) AS DECIMAL(20,2)) FROM invoiced i
         WHERE i.customer_id = c.customer_id AND upper(i.payment_status) = 'PENDING') AS pending_amount
FROM workshop_customers c
