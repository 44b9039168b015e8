SELECT 'teams' AS table_name, CAST(team_id AS BIGINT) AS row_key, 'team_id' AS column_name FROM teams WHERE team_id IS NULL
UNION ALL
SELECT 'teams' AS table_name, CAST(team_id AS BIGINT) AS row_key, 'team_name' AS column_name FROM teams WHERE team_name IS NULL
UNION ALL
SELECT 'teams' AS table_name, CAST(team_id AS BIGINT) AS row_key, 'mng_start_date' AS column_name FROM teams WHERE mng_start_date IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(emp_id AS BIGINT) AS row_key, 'emp_id' AS column_name FROM employees WHERE emp_id IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(emp_id AS BIGINT) AS row_key, 'emp_name' AS column_name FROM employees WHERE emp_name IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(emp_id AS BIGINT) AS row_key, 'dob' AS column_name FROM employees WHERE dob IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(emp_id AS BIGINT) AS row_key, 'sex' AS column_name FROM employees WHERE sex IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(emp_id AS BIGINT) AS row_key, 'hourly_pay' AS column_name FROM employees WHERE hourly_pay IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(emp_id AS BIGINT) AS row_key, 'email_id' AS column_name FROM employees WHERE email_id IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(emp_id AS BIGINT) AS row_key, 'phone_no' AS column_name FROM employees WHERE phone_no IS NULL
UNION ALL
SELECT 'workshop_customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'customer_id' AS column_name FROM workshop_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'workshop_customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'customer_name' AS column_name FROM workshop_customers WHERE customer_name IS NULL
UNION ALL
SELECT 'workshop_customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'contact_number' AS column_name FROM workshop_customers WHERE contact_number IS NULL
UNION ALL
SELECT 'workshop_customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'dob' AS column_name FROM workshop_customers WHERE dob IS NULL
UNION ALL
SELECT 'workshop_customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'address' AS column_name FROM workshop_customers WHERE address IS NULL
UNION ALL
SELECT 'workshop_customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, 'emailid' AS column_name FROM workshop_customers WHERE emailid IS NULL
UNION ALL
SELECT 'spare_parts' AS table_name, CAST(part_id AS BIGINT) AS row_key, 'part_id' AS column_name FROM spare_parts WHERE part_id IS NULL
UNION ALL
SELECT 'spare_parts' AS table_name, CAST(part_id AS BIGINT) AS row_key, 'part_name' AS column_name FROM spare_parts WHERE part_name IS NULL
UNION ALL
SELECT 'spare_parts' AS table_name, CAST(part_id AS BIGINT) AS row_key, 'purchase_date' AS column_name FROM spare_parts WHERE purchase_date IS NULL
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS BIGINT) AS row_key, 'vehicle_id' AS column_name FROM vehicles WHERE vehicle_id IS NULL
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS BIGINT) AS row_key, 'vehicle_name' AS column_name FROM vehicles WHERE vehicle_name IS NULL
UNION ALL
SELECT 'service_records' AS table_name, CAST(record_id AS BIGINT) AS row_key, 'record_id' AS column_name FROM service_records WHERE record_id IS NULL
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS BIGINT) AS row_key, 'payment_id' AS column_name FROM payments WHERE payment_id IS NULL
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS BIGINT) AS row_key, 'invoice_id' AS column_name FROM payments WHERE invoice_id IS NULL
UNION ALL
SELECT 'part_usage' AS table_name, CAST(usage_seq AS BIGINT) AS row_key, 'usage_seq' AS column_name FROM part_usage WHERE usage_seq IS NULL
UNION ALL
SELECT 'part_usage' AS table_name, CAST(usage_seq AS BIGINT) AS row_key, 'quantity' AS column_name FROM part_usage WHERE quantity IS NULL
