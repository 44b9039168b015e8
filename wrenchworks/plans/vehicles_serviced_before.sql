SELECT vehicle_id, customer_id, vehicle_name FROM vehicles
WHERE vehicle_id IN (SELECT vehicle_id FROM service_records WHERE delivery_date < DATE '2022-01-01')
