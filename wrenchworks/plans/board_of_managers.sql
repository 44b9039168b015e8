SELECT e.emp_id, e.emp_name, d.team_id, t.team_name
FROM departments d
JOIN employees e ON e.emp_id = d.mng_id
JOIN teams t ON t.team_id = d.team_id
