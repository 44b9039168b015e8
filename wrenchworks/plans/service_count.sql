SELECT u.team_id, t.team_name, count(*) AS service_count
FROM part_usage u JOIN teams t ON u.team_id = t.team_id
GROUP BY u.team_id, t.team_name
