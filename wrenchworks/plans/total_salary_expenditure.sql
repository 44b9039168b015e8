SELECT CAST(sum(CAST(hourly_pay * 2184 AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_salary_expenditure
FROM employees
