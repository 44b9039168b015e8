WITH RECURSIVE changes AS (
    SELECT emp_id, hourly_pay,
           row_number() OVER (PARTITION BY emp_id ORDER BY changed_at, change_id) AS k
    FROM (SELECT DISTINCT * FROM employee_pay_changes)
    WHERE emp_id IN (SELECT emp_id FROM employees)
),
walk(emp_id, k, pay, salary) AS (
    SELECT emp_id, CAST(0 AS BIGINT), hourly_pay, CAST(hourly_pay * 2184 AS DECIMAL(18,2)) FROM employees
    UNION ALL
    SELECT w.emp_id, w.k + 1, c.hourly_pay, CAST(w.salary + (c.hourly_pay - w.pay) * 2184 AS DECIMAL(18,2))
    FROM walk w JOIN changes c ON c.emp_id = w.emp_id AND c.k = w.k + 1
)
SELECT w.emp_id, w.pay AS hourly_pay, CAST(w.salary AS DECIMAL(10,2)) AS ann_salary
FROM walk w JOIN (SELECT emp_id, max(k) AS mk FROM walk GROUP BY emp_id) m ON w.emp_id = m.emp_id AND w.k = m.mk
