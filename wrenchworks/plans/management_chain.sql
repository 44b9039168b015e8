WITH RECURSIVE parent AS (
    SELECT e.emp_id, CASE WHEN m.emp_id IS NOT NULL THEN e.mng_id END AS up
    FROM employees e LEFT JOIN (SELECT DISTINCT emp_id FROM employees) m ON e.mng_id = m.emp_id
),
walk(emp_id, cur, depth) AS (
    SELECT emp_id, emp_id, 0 FROM parent
    UNION ALL
    SELECT w.emp_id, p.up, w.depth + 1
    FROM walk w JOIN parent p ON p.emp_id = w.cur
    WHERE p.up IS NOT NULL AND w.depth <= (SELECT count(*) FROM employees)
),
last_step AS (
    SELECT w.emp_id, w.cur, w.depth FROM walk w
    JOIN (SELECT emp_id, max(depth) AS md FROM walk GROUP BY emp_id) m
      ON w.emp_id = m.emp_id AND w.depth = m.md
)
SELECT l.emp_id,
       CASE WHEN p.up IS NULL THEN l.cur END AS top_manager_id,
       CAST(CASE WHEN p.up IS NULL THEN l.depth END AS INTEGER) AS depth
FROM last_step l JOIN parent p ON p.emp_id = l.cur
