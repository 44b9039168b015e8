SELECT 'teams' AS table_name, 'team_id' AS column_name, CAST(team_id AS VARCHAR) AS value, count(*) AS row_count FROM teams WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'emp_id' AS column_name, CAST(emp_id AS VARCHAR) AS value, count(*) AS row_count FROM employees WHERE emp_id IS NOT NULL GROUP BY emp_id HAVING count(*) > 1
UNION ALL
SELECT 'workshop_customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS row_count FROM workshop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'spare_parts' AS table_name, 'part_id' AS column_name, CAST(part_id AS VARCHAR) AS value, count(*) AS row_count FROM spare_parts WHERE part_id IS NOT NULL GROUP BY part_id HAVING count(*) > 1
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicle_id' AS column_name, CAST(vehicle_id AS VARCHAR) AS value, count(*) AS row_count FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1
UNION ALL
SELECT 'vehicles', 'reg_no', min(reg_no), count(*) FROM vehicles WHERE reg_no IS NOT NULL GROUP BY lower(strip_accents(reg_no)) HAVING count(*) > 1
UNION ALL
SELECT 'vehicles', 'vin', min(vin), count(*) FROM vehicles WHERE vin IS NOT NULL GROUP BY lower(strip_accents(vin)) HAVING count(*) > 1
UNION ALL
SELECT 'service_records' AS table_name, 'record_id' AS column_name, CAST(record_id AS VARCHAR) AS value, count(*) AS row_count FROM service_records WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, CAST(payment_id AS VARCHAR) AS value, count(*) AS row_count FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
