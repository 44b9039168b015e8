SELECT 'teams' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE coalesce(team_id IS NULL, false) OR coalesce(team_name IS NULL, false) OR coalesce(mng_start_date IS NULL, false) OR coalesce(length(team_name) > 30, false) OR coalesce(team_id IN (SELECT team_id FROM teams GROUP BY team_id HAVING count(*) > 1), false)) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (coalesce(team_id IS NULL, false) OR coalesce(team_name IS NULL, false) OR coalesce(mng_start_date IS NULL, false) OR coalesce(length(team_name) > 30, false) OR coalesce(team_id IN (SELECT team_id FROM teams GROUP BY team_id HAVING count(*) > 1), false))) AS rows_clean
FROM teams
UNION ALL
SELECT 'employees' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE coalesce(emp_id IS NULL, false) OR coalesce(emp_name IS NULL, false) OR coalesce(dob IS NULL, false) OR coalesce(sex IS NULL, false) OR coalesce(hourly_pay IS NULL, false) OR coalesce(email_id IS NULL, false) OR coalesce(phone_no IS NULL, false) OR coalesce(length(emp_name) > 30, false) OR coalesce(length(sex) > 10, false) OR coalesce(length(email_id) > 50, false) OR coalesce(emp_id IN (SELECT emp_id FROM employees GROUP BY emp_id HAVING count(*) > 1), false) OR coalesce((team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)), false) OR coalesce((mng_id IS NOT NULL AND mng_id NOT IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL)), false)) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (coalesce(emp_id IS NULL, false) OR coalesce(emp_name IS NULL, false) OR coalesce(dob IS NULL, false) OR coalesce(sex IS NULL, false) OR coalesce(hourly_pay IS NULL, false) OR coalesce(email_id IS NULL, false) OR coalesce(phone_no IS NULL, false) OR coalesce(length(emp_name) > 30, false) OR coalesce(length(sex) > 10, false) OR coalesce(length(email_id) > 50, false) OR coalesce(emp_id IN (SELECT emp_id FROM employees GROUP BY emp_id HAVING count(*) > 1), false) OR coalesce((team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)), false) OR coalesce((mng_id IS NOT NULL AND mng_id NOT IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL)), false))) AS rows_clean
FROM employees
UNION ALL
SELECT 'departments' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE coalesce((team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)), false) OR coalesce((mng_id IS NOT NULL AND mng_id NOT IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL)), false)) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (coalesce((team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)), false) OR coalesce((mng_id IS NOT NULL AND mng_id NOT IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL)), false))) AS rows_clean
FROM departments
UNION ALL
SELECT 'workshop_customers' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE coalesce(customer_id IS NULL, false) OR coalesce(customer_name IS NULL, false) OR coalesce(contact_number IS NULL, false) OR coalesce(dob IS NULL, false) OR coalesce(address IS NULL, false) OR coalesce(emailid IS NULL, false) OR coalesce(length(customer_name) > 50, false) OR coalesce(length(address) > 1000, false) OR coalesce(length(emailid) > 25, false) OR coalesce(customer_id IN (SELECT customer_id FROM workshop_customers GROUP BY customer_id HAVING count(*) > 1), false)) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (coalesce(customer_id IS NULL, false) OR coalesce(customer_name IS NULL, false) OR coalesce(contact_number IS NULL, false) OR coalesce(dob IS NULL, false) OR coalesce(address IS NULL, false) OR coalesce(emailid IS NULL, false) OR coalesce(length(customer_name) > 50, false) OR coalesce(length(address) > 1000, false) OR coalesce(length(emailid) > 25, false) OR coalesce(customer_id IN (SELECT customer_id FROM workshop_customers GROUP BY customer_id HAVING count(*) > 1), false))) AS rows_clean
FROM workshop_customers
UNION ALL
SELECT 'spare_parts' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE coalesce(part_id IS NULL, false) OR coalesce(part_name IS NULL, false) OR coalesce(purchase_date IS NULL, false) OR coalesce(length(part_name) > 25, false) OR coalesce(length(part_description) > 100, false) OR coalesce(length(manufacturer) > 25, false) OR coalesce(part_id IN (SELECT part_id FROM spare_parts GROUP BY part_id HAVING count(*) > 1), false)) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (coalesce(part_id IS NULL, false) OR coalesce(part_name IS NULL, false) OR coalesce(purchase_date IS NULL, false) OR coalesce(length(part_name) > 25, false) OR coalesce(length(part_description) > 100, false) OR coalesce(length(manufacturer) > 25, false) OR coalesce(part_id IN (SELECT part_id FROM spare_parts GROUP BY part_id HAVING count(*) > 1), false))) AS rows_clean
FROM spare_parts
UNION ALL
SELECT 'vehicles' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE coalesce(vehicle_id IS NULL, false) OR coalesce(vehicle_name IS NULL, false) OR coalesce(length(vehicle_name) > 25, false) OR coalesce(length(reg_no) > 25, false) OR coalesce(length(vin) > 25, false) OR coalesce(length(color) > 25, false) OR coalesce(length(model) > 25, false) OR coalesce(length(fuel_level) > 25, false) OR coalesce(length(prev_service_des) > 100, false) OR coalesce(pur_year NOT BETWEEN 1901 AND 2155, false) OR coalesce(vehicle_id IN (SELECT vehicle_id FROM vehicles GROUP BY vehicle_id HAVING count(*) > 1), false) OR coalesce(lower(strip_accents(reg_no)) IN (SELECT lower(strip_accents(reg_no)) FROM vehicles WHERE reg_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1), false) OR coalesce(lower(strip_accents(vin)) IN (SELECT lower(strip_accents(vin)) FROM vehicles WHERE vin IS NOT NULL GROUP BY 1 HAVING count(*) > 1), false) OR coalesce((customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL)), false)) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (coalesce(vehicle_id IS NULL, false) OR coalesce(vehicle_name IS NULL, false) OR coalesce(length(vehicle_name) > 25, false) OR coalesce(length(reg_no) > 25, false) OR coalesce(length(vin) > 25, false) OR coalesce(length(color) > 25, false) OR coalesce(length(model) > 25, false) OR coalesce(length(fuel_level) > 25, false) OR coalesce(length(prev_service_des) > 100, false) OR coalesce(pur_year NOT BETWEEN 1901 AND 2155, false) OR coalesce(vehicle_id IN (SELECT vehicle_id FROM vehicles GROUP BY vehicle_id HAVING count(*) > 1), false) OR coalesce(lower(strip_accents(reg_no)) IN (SELECT lower(strip_accents(reg_no)) FROM vehicles WHERE reg_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1), false) OR coalesce(lower(strip_accents(vin)) IN (SELECT lower(strip_accents(vin)) FROM vehicles WHERE vin IS NOT NULL GROUP BY 1 HAVING count(*) > 1), false) OR coalesce((customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL)), false))) AS rows_clean
FROM vehicles
UNION ALL
SELECT 'service_records' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE coalesce(record_id IS NULL, false) OR coalesce(length(service_type) > 100, false) OR coalesce(length(customer_requirements) > 100, false) OR coalesce(length(description) > 100, false) OR coalesce(NOT regexp_full_match(time, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) OR coalesce(record_id IN (SELECT record_id FROM service_records GROUP BY record_id HAVING count(*) > 1), false) OR coalesce((customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL)), false) OR coalesce((vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)), false)) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (coalesce(record_id IS NULL, false) OR coalesce(length(service_type) > 100, false) OR coalesce(length(customer_requirements) > 100, false) OR coalesce(length(description) > 100, false) OR coalesce(NOT regexp_full_match(time, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) OR coalesce(record_id IN (SELECT record_id FROM service_records GROUP BY record_id HAVING count(*) > 1), false) OR coalesce((customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL)), false) OR coalesce((vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)), false))) AS rows_clean
FROM service_records
UNION ALL
SELECT 'payments' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE coalesce(payment_id IS NULL, false) OR coalesce(invoice_id IS NULL, false) OR coalesce(length(invoice_id) > 25, false) OR coalesce(length(mode_of_payment) > 50, false) OR coalesce(upper(payment_status) NOT IN ('PAID', 'PENDING'), false) OR coalesce(payment_id IN (SELECT payment_id FROM payments GROUP BY payment_id HAVING count(*) > 1), false) OR coalesce((customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL)), false) OR coalesce((vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)), false) OR coalesce((record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM service_records WHERE record_id IS NOT NULL)), false)) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (coalesce(payment_id IS NULL, false) OR coalesce(invoice_id IS NULL, false) OR coalesce(length(invoice_id) > 25, false) OR coalesce(length(mode_of_payment) > 50, false) OR coalesce(upper(payment_status) NOT IN ('PAID', 'PENDING'), false) OR coalesce(payment_id IN (SELECT payment_id FROM payments GROUP BY payment_id HAVING count(*) > 1), false) OR coalesce((customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL)), false) OR coalesce((vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)), false) OR coalesce((record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM service_records WHERE record_id IS NOT NULL)), false))) AS rows_clean
FROM payments
UNION ALL
SELECT 'part_usage' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE coalesce(usage_seq IS NULL, false) OR coalesce(quantity IS NULL, false) OR coalesce((team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)), false) OR coalesce((vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)), false) OR coalesce((record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM service_records WHERE record_id IS NOT NULL)), false) OR coalesce((part_id IS NOT NULL AND part_id NOT IN (SELECT part_id FROM spare_parts WHERE part_id IS NOT NULL)), false)) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (coalesce(usage_seq IS NULL, false) OR coalesce(quantity IS NULL, false) OR coalesce((team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)), false) OR coalesce((vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)), false) OR coalesce((record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM service_records WHERE record_id IS NOT NULL)), false) OR coalesce((part_id IS NOT NULL AND part_id NOT IN (SELECT part_id FROM spare_parts WHERE part_id IS NOT NULL)), false))) AS rows_clean
FROM part_usage
UNION ALL
SELECT 'employee_pay_changes' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE false) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (false)) AS rows_clean
FROM employee_pay_changes
UNION ALL
SELECT 'part_stock_changes' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE false) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (false)) AS rows_clean
FROM part_stock_changes
