SELECT r.record_id, v.vehicle_name, c.customer_name, r.vehicle_id, r.customer_id,
       r.date, r.service_cost, r.material_cost, r.delivery_date
FROM service_records r
JOIN vehicles v ON r.vehicle_id = v.vehicle_id
JOIN workshop_customers c ON r.customer_id = c.customer_id
