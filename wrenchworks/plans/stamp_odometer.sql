SELECT r.record_id, v.kms_driven AS odometer_reading
FROM service_records r LEFT JOIN vehicles v ON r.vehicle_id = v.vehicle_id
