SELECT t.team_id, t.team_name, CAST(sum(r.service_cost + r.material_cost) AS DECIMAL(20,2)) AS total_cost
FROM service_records r
JOIN payments p ON p.record_id = r.record_id AND p.vehicle_id = r.vehicle_id
JOIN part_usage u ON u.record_id = r.record_id
JOIN teams t ON t.team_id = u.team_id
GROUP BY t.team_id, t.team_name
