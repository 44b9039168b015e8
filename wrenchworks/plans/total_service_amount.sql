SELECT CAST(sum(service_cost) + sum(material_cost) AS DECIMAL(21,2)) AS total_service_amount
FROM service_records
