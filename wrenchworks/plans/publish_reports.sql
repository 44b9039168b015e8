SELECT 'service_count' AS report_name, (SELECT count(*) FROM (
SELECT u.team_id, t.team_name, count(*) AS service_count
FROM part_usage u JOIN teams t ON u.team_id = t.team_id
GROUP BY u.team_id, t.team_name
)) AS row_count
UNION ALL
SELECT 'maintenance_record' AS report_name, (SELECT count(*) FROM (
SELECT r.record_id, v.vehicle_name, c.customer_name, r.vehicle_id, r.customer_id,
       r.date, r.service_cost, r.material_cost, r.delivery_date
FROM service_records r
JOIN vehicles v ON r.vehicle_id = v.vehicle_id
JOIN workshop_customers c ON r.customer_id = c.customer_id
)) AS row_count
UNION ALL
SELECT 'payment_record' AS report_name, (SELECT count(*) FROM (
SELECT p.payment_id, v.vehicle_name, c.customer_name, p.vehicle_id, p.customer_id,
       p.record_id, p.invoice_id, p.payment_date, p.payment_status
FROM payments p
JOIN vehicles v ON p.vehicle_id = v.vehicle_id
JOIN workshop_customers c ON p.customer_id = c.customer_id
)) AS row_count
UNION ALL
SELECT 'vehicle_service_expense' AS report_name, (SELECT count(*) FROM (
SELECT vehicle_id, customer_id, CAST(sum(service_cost + material_cost) AS DECIMAL(20,2)) AS total_cost
FROM service_records GROUP BY vehicle_id, customer_id
)) AS row_count
UNION ALL
SELECT 'vehicle_bill_paid' AS report_name, (SELECT count(*) FROM (
WITH invoiced AS (
    SELECT p.*,
           CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2)) AS total
    FROM payments p LEFT JOIN service_records r ON p.record_id = r.record_id
)
SELECT vehicle_id, customer_id, CAST(sum(total) AS DECIMAL(20,2)) AS total_amount_paid
FROM invoiced GROUP BY vehicle_id, customer_id
)) AS row_count
UNION ALL
SELECT 'team_salary_split_up' AS report_name, (SELECT count(*) FROM (
SELECT e.team_id, t.team_name,
       CAST(sum(CAST(e.hourly_pay * 2184 AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_salary
FROM employees e JOIN teams t ON e.team_id = t.team_id
GROUP BY e.team_id, t.team_name
)) AS row_count
UNION ALL
SELECT 'board_of_managers' AS report_name, (SELECT count(*) FROM (
SELECT e.emp_id, e.emp_name, d.team_id, t.team_name
FROM departments d
JOIN employees e ON e.emp_id = d.mng_id
JOIN teams t ON t.team_id = d.team_id
)) AS row_count
UNION ALL
SELECT 'team_expense' AS report_name, (SELECT count(*) FROM (
SELECT t.team_id, t.team_name, CAST(sum(r.service_cost + r.material_cost) AS DECIMAL(20,2)) AS total_cost
FROM service_records r
JOIN payments p ON p.record_id = r.record_id AND p.vehicle_id = r.vehicle_id
JOIN part_usage u ON u.record_id = r.record_id
JOIN teams t ON t.team_id = u.team_id
GROUP BY t.team_id, t.team_name
)) AS row_count
UNION ALL
SELECT 'team_paid' AS report_name, (SELECT count(*) FROM (
SELECT t.team_id, t.team_name,
       CAST(sum(CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_bill_amount
FROM payments p
JOIN service_records r ON p.record_id = r.record_id
JOIN part_usage u ON u.record_id = r.record_id
JOIN teams t ON t.team_id = u.team_id
GROUP BY t.team_id, t.team_name
)) AS row_count
UNION ALL
SELECT 'profit_margin' AS report_name, (SELECT count(*) FROM (
WITH paid AS (SELECT t.team_id, t.team_name,
       CAST(sum(CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_bill_amount
FROM payments p
JOIN service_records r ON p.record_id = r.record_id
JOIN part_usage u ON u.record_id = r.record_id
JOIN teams t ON t.team_id = u.team_id
GROUP BY t.team_id, t.team_name),
expense AS (SELECT t.team_id, t.team_name, CAST(sum(r.service_cost + r.material_cost) AS DECIMAL(20,2)) AS total_cost
FROM service_records r
JOIN payments p ON p.record_id = r.record_id AND p.vehicle_id = r.vehicle_id
JOIN part_usage u ON u.record_id = r.record_id
JOIN teams t ON t.team_id = u.team_id
GROUP BY t.team_id, t.team_name)
SELECT paid.team_id, paid.team_name,
       CAST(paid.total_bill_amount - expense.total_cost AS DECIMAL(21,2)) AS profit_margin
FROM paid JOIN expense ON lower(strip_accents(paid.team_name)) = lower(strip_accents(expense.team_name))
)) AS row_count
