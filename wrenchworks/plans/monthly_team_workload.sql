SELECT u.team_id, CAST(date_trunc('month', r.date) AS DATE) AS month,
       count(*) AS usage_rows, count(DISTINCT u.record_id) AS visits
FROM part_usage u JOIN service_records r ON u.record_id = r.record_id
WHERE u.team_id IS NOT NULL AND r.date IS NOT NULL
GROUP BY u.team_id, CAST(date_trunc('month', r.date) AS DATE)
