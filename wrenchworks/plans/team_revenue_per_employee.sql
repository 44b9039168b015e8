WITH paid AS (
    SELECT u.team_id, date_trunc('month', p.payment_date)::DATE AS month,
           sum(round(r.service_cost * 1.18 + r.material_cost * 1.18, 2)) AS invoiced
    FROM payments p JOIN service_records r USING (record_id) JOIN part_usage u USING (record_id) JOIN teams t ON u.team_id = t.team_id
    WHERE p.payment_date IS NOT NULL GROUP BY ALL
), months AS (SELECT DISTINCT month FROM paid),
latest AS (
    SELECT m.month, c.emp_id, arg_max({'team': c.team_id}, (c.changed_at, c.change_id)).team AS team_id
    FROM months m JOIN employee_team_changes c ON c.changed_at AT TIME ZONE 'UTC' < m.month + INTERVAL 1 MONTH GROUP BY ALL
), members AS (
    SELECT m.month, CASE WHEN l.emp_id IS NULL THEN e.team_id ELSE l.team_id END AS team_id, count(*) AS members
    FROM months m CROSS JOIN employees e LEFT JOIN latest l ON l.month = m.month AND l.emp_id = e.emp_id GROUP BY ALL
)
SELECT p.team_id, p.month, p.invoiced, coalesce(members, 0) AS members,
       CASE WHEN members > 0 THEN round((p.invoiced::DECIMAL(28,6) / members)::DECIMAL(28,8), 2)::DECIMAL(20,2) END AS per_employee
FROM paid p LEFT JOIN members USING (month, team_id)
