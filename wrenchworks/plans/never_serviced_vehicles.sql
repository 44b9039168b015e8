SELECT vehicle_id, customer_id, vehicle_name FROM vehicles
WHERE vehicle_id NOT IN (SELECT vehicle_id FROM service_records)
