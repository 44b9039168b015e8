SELECT min(v.vehicle_name) AS vehicle_name, min(t.team_name) AS team_name
FROM part_usage u
JOIN vehicles v ON u.vehicle_id = v.vehicle_id
JOIN teams t ON t.team_id = u.team_id
WHERE v.vehicle_name IS NOT NULL AND t.team_name IS NOT NULL
GROUP BY lower(strip_accents(v.vehicle_name)), lower(strip_accents(t.team_name))
