SELECT vehicle_id, CASE WHEN count(service_cost + material_cost) = 0 THEN NULL ELSE CAST((CASE WHEN sum(CAST((service_cost + material_cost) * 100 AS HUGEINT)) >= 0 THEN (sum(CAST((service_cost + material_cost) * 100 AS HUGEINT)) * 20000 + count(service_cost + material_cost)) // (2 * count(service_cost + material_cost)) ELSE -((-sum(CAST((service_cost + material_cost) * 100 AS HUGEINT)) * 20000 + count(service_cost + material_cost)) // (2 * count(service_cost + material_cost))) END) * 0.000001 AS DECIMAL(20,6)) END AS avg_service_cost
FROM service_records GROUP BY vehicle_id
