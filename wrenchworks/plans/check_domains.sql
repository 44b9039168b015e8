SELECT 'teams' AS table_name, CAST(team_id AS BIGINT) AS row_key, 'team_name' AS column_name FROM teams WHERE length(team_name) > 30
UNION ALL
SELECT 'employees' AS table_name, CAST(emp_id AS BIGINT) AS row_key, 'emp_name' AS column_name FROM employees WHERE length(emp_name) > 30
UNION ALL
SELECT 'employees' AS table_name, CAST(emp_id AS BIGINT) AS row_key, 'sex' AS column_name FROM employees WHERE length(sex) > 10
UNION ALL
SELECT 'employees' AS table_name, CAST(emp_id AS BIGINT) AS row_key, 'email_id' AS column_name FROM employees WHERE length(email_id) > 50
UNION ALL
SELECT 'workshop_customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'customer_name' AS column_name FROM workshop_customers WHERE length(customer_name) > 50
UNION ALL
SELECT 'workshop_customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'address' AS column_name FROM workshop_customers WHERE length(address) > 1000
UNION ALL
SELECT 'workshop_customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'emailid' AS column_name FROM workshop_customers WHERE length(emailid) > 25
UNION ALL
SELECT 'spare_parts' AS table_name, CAST(part_id AS BIGINT) AS row_key, 'part_name' AS column_name FROM spare_parts WHERE length(part_name) > 25
UNION ALL
SELECT 'spare_parts' AS table_name, CAST(part_id AS BIGINT) AS row_key, 'part_description' AS column_name FROM spare_parts WHERE length(part_description) > 100
UNION ALL
SELECT 'spare_parts' AS table_name, CAST(part_id AS BIGINT) AS row_key, 'manufacturer' AS column_name FROM spare_parts WHERE length(manufacturer) > 25
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS BIGINT) AS row_key, 'vehicle_name' AS column_name FROM vehicles WHERE length(vehicle_name) > 25
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS BIGINT) AS row_key, 'reg_no' AS column_name FROM vehicles WHERE length(reg_no) > 25
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS BIGINT) AS row_key, 'vin' AS column_name FROM vehicles WHERE length(vin) > 25
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS BIGINT) AS row_key, 'color' AS column_name FROM vehicles WHERE length(color) > 25
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS BIGINT) AS row_key, 'model' AS column_name FROM vehicles WHERE length(model) > 25
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS BIGINT) AS row_key, 'fuel_level' AS column_name FROM vehicles WHERE length(fuel_level) > 25
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS BIGINT) AS row_key, 'prev_service_des' AS column_name FROM vehicles WHERE length(prev_service_des) > 100
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS BIGINT) AS row_key, 'pur_year' AS column_name FROM vehicles WHERE pur_year NOT BETWEEN 1901 AND 2155
UNION ALL
SELECT 'service_records' AS table_name, CAST(record_id AS BIGINT) AS row_key, 'service_type' AS column_name FROM service_records WHERE length(service_type) > 100
UNION ALL
SELECT 'service_records' AS table_name, CAST(record_id AS BIGINT) AS row_key, 'customer_requirements' AS column_name FROM service_records WHERE length(customer_requirements) > 100
UNION ALL
SELECT 'service_records' AS table_name, CAST(record_id AS BIGINT) AS row_key, 'description' AS column_name FROM service_records WHERE length(description) > 100
UNION ALL
SELECT 'service_records' AS table_name, CAST(record_id AS BIGINT) AS row_key, 'time' AS column_name FROM service_records WHERE NOT regexp_full_match(time, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS BIGINT) AS row_key, 'invoice_id' AS column_name FROM payments WHERE length(invoice_id) > 25
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS BIGINT) AS row_key, 'mode_of_payment' AS column_name FROM payments WHERE length(mode_of_payment) > 50
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS BIGINT) AS row_key, 'payment_status' AS column_name FROM payments WHERE upper(payment_status) NOT IN ('PAID', 'PENDING')
