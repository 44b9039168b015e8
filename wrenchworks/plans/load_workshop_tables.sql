SELECT 'teams' AS table_name, count(*) AS row_count FROM teams
UNION ALL
SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL
SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
UNION ALL
SELECT 'workshop_customers' AS table_name, count(*) AS row_count FROM workshop_customers
UNION ALL
SELECT 'spare_parts' AS table_name, count(*) AS row_count FROM spare_parts
UNION ALL
SELECT 'vehicles' AS table_name, count(*) AS row_count FROM vehicles
UNION ALL
SELECT 'service_records' AS table_name, count(*) AS row_count FROM service_records
UNION ALL
SELECT 'payments' AS table_name, count(*) AS row_count FROM payments
UNION ALL
SELECT 'part_usage' AS table_name, count(*) AS row_count FROM part_usage
UNION ALL
SELECT 'employee_pay_changes' AS table_name, count(*) AS row_count FROM employee_pay_changes
UNION ALL
SELECT 'part_stock_changes' AS table_name, count(*) AS row_count FROM part_stock_changes
