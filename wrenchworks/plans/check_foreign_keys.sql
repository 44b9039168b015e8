SELECT 'employees' AS child_table, 'team_id' AS child_column, team_id AS missing_key, count(*) AS row_count FROM employees WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL) GROUP BY team_id
UNION ALL
SELECT 'departments' AS child_table, 'team_id' AS child_column, team_id AS missing_key, count(*) AS row_count FROM departments WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL) GROUP BY team_id
UNION ALL
SELECT 'part_usage' AS child_table, 'team_id' AS child_column, team_id AS missing_key, count(*) AS row_count FROM part_usage WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL) GROUP BY team_id
UNION ALL
SELECT 'employees' AS child_table, 'mng_id' AS child_column, mng_id AS missing_key, count(*) AS row_count FROM employees WHERE mng_id IS NOT NULL AND mng_id NOT IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL) GROUP BY mng_id
UNION ALL
SELECT 'departments' AS child_table, 'mng_id' AS child_column, mng_id AS missing_key, count(*) AS row_count FROM departments WHERE mng_id IS NOT NULL AND mng_id NOT IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL) GROUP BY mng_id
UNION ALL
SELECT 'vehicles' AS child_table, 'customer_id' AS child_column, customer_id AS missing_key, count(*) AS row_count FROM vehicles WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'service_records' AS child_table, 'customer_id' AS child_column, customer_id AS missing_key, count(*) AS row_count FROM service_records WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'payments' AS child_table, 'customer_id' AS child_column, customer_id AS missing_key, count(*) AS row_count FROM payments WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'service_records' AS child_table, 'vehicle_id' AS child_column, vehicle_id AS missing_key, count(*) AS row_count FROM service_records WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) GROUP BY vehicle_id
UNION ALL
SELECT 'payments' AS child_table, 'vehicle_id' AS child_column, vehicle_id AS missing_key, count(*) AS row_count FROM payments WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) GROUP BY vehicle_id
UNION ALL
SELECT 'part_usage' AS child_table, 'vehicle_id' AS child_column, vehicle_id AS missing_key, count(*) AS row_count FROM part_usage WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) GROUP BY vehicle_id
UNION ALL
SELECT 'payments' AS child_table, 'record_id' AS child_column, record_id AS missing_key, count(*) AS row_count FROM payments WHERE record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM service_records WHERE record_id IS NOT NULL) GROUP BY record_id
UNION ALL
SELECT 'part_usage' AS child_table, 'record_id' AS child_column, record_id AS missing_key, count(*) AS row_count FROM part_usage WHERE record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM service_records WHERE record_id IS NOT NULL) GROUP BY record_id
UNION ALL
SELECT 'part_usage' AS child_table, 'part_id' AS child_column, part_id AS missing_key, count(*) AS row_count FROM part_usage WHERE part_id IS NOT NULL AND part_id NOT IN (SELECT part_id FROM spare_parts WHERE part_id IS NOT NULL) GROUP BY part_id
