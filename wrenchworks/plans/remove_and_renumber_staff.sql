WITH kept AS (SELECT emp_id AS old, mng_id AS boss, row_number() OVER (ORDER BY emp_id) AS new FROM employees WHERE NOT coalesce(dob < DATE '1985-01-01', false))
SELECT k.old AS old_emp_id, k.new AS emp_id, m.new AS mng_id, (SELECT count(*) FROM departments d WHERE d.mng_id = k.old) AS department_links
FROM kept k LEFT JOIN kept m ON k.boss = m.old
