SELECT customer_id, count(vehicle_id) AS vehicle_count FROM vehicles
GROUP BY customer_id HAVING count(vehicle_id) > 1
