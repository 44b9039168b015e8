SELECT emp_id, CAST(hourly_pay * 2184 AS DECIMAL(10,2)) AS ann_salary FROM employees
