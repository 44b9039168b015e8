SELECT emp_id,
       NOT coalesce(emp_name IS NULL OR dob IS NULL OR sex IS NULL OR hourly_pay IS NULL OR email_id IS NULL OR phone_no IS NULL
            OR length(emp_name) > 30 OR length(sex) > 10 OR length(email_id) > 50
            OR (team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL))
            OR (mng_id IS NOT NULL AND mng_id NOT IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL)), false) AS accepted,
       CAST(hourly_pay * 2184 AS DECIMAL(10,2)) AS ann_salary
FROM employees
