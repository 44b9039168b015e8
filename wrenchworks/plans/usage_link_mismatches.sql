SELECT u.usage_seq, u.record_id, u.vehicle_id AS usage_vehicle_id, r.vehicle_id AS record_vehicle_id
FROM part_usage u JOIN service_records r ON u.record_id = r.record_id
WHERE u.vehicle_id IS NOT NULL AND r.vehicle_id IS NOT NULL AND u.vehicle_id <> r.vehicle_id
