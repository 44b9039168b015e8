SELECT p.payment_id,
       NOT coalesce(p.invoice_id IS NULL OR length(p.invoice_id) > 25 OR length(p.mode_of_payment) > 50
            OR upper(p.payment_status) NOT IN ('PAID', 'PENDING')
            OR (p.customer_id IS NOT NULL AND p.customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL))
            OR (p.vehicle_id IS NOT NULL AND p.vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL))
            OR (p.record_id IS NOT NULL AND p.record_id NOT IN (SELECT record_id FROM service_records WHERE record_id IS NOT NULL)), false) AS accepted,
       CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2)) AS total_amount,
       upper(p.payment_status) AS payment_status
FROM payments p LEFT JOIN service_records r ON p.record_id = r.record_id
