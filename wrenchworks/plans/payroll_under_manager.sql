WITH RECURSIVE below(boss, emp_id) AS (
    SELECT e.mng_id, e.emp_id FROM employees e JOIN employees m ON e.mng_id = m.emp_id
    UNION
    SELECT m.mng_id, b.emp_id FROM below b JOIN employees m ON b.boss = m.emp_id JOIN employees up ON m.mng_id = up.emp_id
)
SELECT b.boss AS emp_id, count(*) FILTER (e.mng_id = b.boss) AS direct_reports, count(*) AS all_reports,
       sum(e.hourly_pay * 2184)::DECIMAL(20,2) AS payroll
FROM below b JOIN employees e USING (emp_id) WHERE b.boss <> b.emp_id GROUP BY b.boss
