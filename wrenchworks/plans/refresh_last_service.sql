SELECT v.vehicle_id, CASE WHEN m.vehicle_id IS NOT NULL THEN m.last ELSE v.prev_service END AS prev_service
FROM vehicles v LEFT JOIN (
    SELECT vehicle_id, max(delivery_date) AS last FROM service_records WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
) m ON v.vehicle_id = m.vehicle_id
