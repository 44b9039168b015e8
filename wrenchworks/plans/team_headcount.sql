SELECT t.team_id, t.team_name, count(e.emp_id) AS employee_count
FROM teams t LEFT JOIN employees e ON t.team_id = e.team_id
GROUP BY t.team_id, t.team_name
