SELECT r.record_id,
       NOT coalesce(length(r.service_type) > 100 OR length(r.customer_requirements) > 100 OR length(r.description) > 100
            OR NOT regexp_full_match(r.time, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            OR (r.vehicle_id IS NOT NULL AND r.vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL))
            OR (r.customer_id IS NOT NULL AND r.customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL)), false) AS accepted,
       v.kms_driven AS odometer_reading
FROM service_records r LEFT JOIN vehicles v ON r.vehicle_id = v.vehicle_id
