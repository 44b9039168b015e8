SELECT p.payment_id, v.vehicle_name, c.customer_name, p.vehicle_id, p.customer_id,
       p.record_id, p.invoice_id, p.payment_date, p.payment_status
FROM payments p
JOIN vehicles v ON p.vehicle_id = v.vehicle_id
JOIN workshop_customers c ON p.customer_id = c.customer_id
