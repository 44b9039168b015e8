SELECT vehicle_id, customer_id, vehicle_name, reg_no FROM vehicles
WHERE vehicle_id IN (SELECT vehicle_id FROM service_records WHERE delivery_date IS NULL)
