SELECT e.team_id, t.team_name,
       CAST(sum(CAST(e.hourly_pay * 2184 AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_salary
FROM employees e JOIN teams t ON e.team_id = t.team_id
GROUP BY e.team_id, t.team_name
