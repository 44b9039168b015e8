SELECT emp_id, emp_name, team_id, mng_id FROM employees WHERE mng_id = 1
