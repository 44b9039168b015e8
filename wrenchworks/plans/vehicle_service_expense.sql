SELECT vehicle_id, customer_id, CAST(sum(service_cost + material_cost) AS DECIMAL(20,2)) AS total_cost
FROM service_records GROUP BY vehicle_id, customer_id
