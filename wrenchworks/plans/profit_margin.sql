WITH paid AS (SELECT t.team_id, t.team_name,
       CAST(sum(CAST(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_bill_amount
FROM payments p
JOIN service_records r ON p.record_id = r.record_id
JOIN part_usage u ON u.record_id = r.record_id
JOIN teams t ON t.team_id = u.team_id
GROUP BY t.team_id, t.team_name),
expense AS (SELECT t.team_id, t.team_name, CAST(sum(r.service_cost + r.material_cost) AS DECIMAL(20,2)) AS total_cost
FROM service_records r
JOIN payments p ON p.record_id = r.record_id AND p.vehicle_id = r.vehicle_id
JOIN part_usage u ON u.record_id = r.record_id
JOIN teams t ON t.team_id = u.team_id
GROUP BY t.team_id, t.team_name)
SELECT paid.team_id, paid.team_name,
       CAST(paid.total_bill_amount - expense.total_cost AS DECIMAL(21,2)) AS profit_margin
FROM paid JOIN expense ON lower(strip_accents(paid.team_name)) = lower(strip_accents(expense.team_name))
