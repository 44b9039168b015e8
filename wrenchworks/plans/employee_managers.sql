SELECT e.emp_id, e.emp_name, e.mng_id, m.emp_name AS manager_name
FROM employees e LEFT JOIN employees m ON e.mng_id = m.emp_id
