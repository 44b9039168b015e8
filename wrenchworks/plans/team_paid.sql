SELECT t.team_id, t.team_name,
       CAST(sum(CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_bill_amount
FROM payments p
JOIN service_records r ON p.record_id = r.record_id
JOIN part_usage u ON u.record_id = r.record_id
JOIN teams t ON t.team_id = u.team_id
GROUP BY t.team_id, t.team_name
