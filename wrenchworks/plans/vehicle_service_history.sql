SELECT vehicle_id, count(*) AS visits, min(date) AS first_visit, max(date) AS last_visit,
       max(delivery_date) AS last_delivery, CAST(sum(service_cost + material_cost) AS DECIMAL(20,2)) AS total_cost
FROM service_records WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
