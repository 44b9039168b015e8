WITH latest AS (
    SELECT emp_id, hourly_pay,
           row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM employee_pay_changes)
)
SELECT e.emp_id, l.hourly_pay,
       CAST(e.ann_salary + (l.hourly_pay - e.hourly_pay) * 2184 AS DECIMAL(10,2)) AS ann_salary
FROM employees e JOIN latest l ON l.emp_id = e.emp_id AND l.rn = 1
