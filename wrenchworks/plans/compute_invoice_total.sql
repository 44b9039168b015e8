SELECT p.payment_id,
       CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2)) AS total_amount
FROM payments p LEFT JOIN service_records r ON p.record_id = r.record_id
