WITH RECURSIVE used AS (
    SELECT part_id, quantity AS used,
           row_number() OVER (PARTITION BY part_id ORDER BY usage_seq, quantity) AS k
    FROM part_usage WHERE part_id IS NOT NULL
),
walk(part_id, k, q, lots) AS (
    SELECT part_id, CAST(0 AS BIGINT), CAST(quantity AS BIGINT), CAST(0 AS BIGINT) FROM spare_parts
    UNION ALL
    SELECT w.part_id, w.k + 1,
           CASE WHEN w.q - u.used < 10 THEN w.q - u.used + 100 ELSE w.q - u.used END,
           w.lots + CASE WHEN w.q - u.used < 10 THEN 1 ELSE 0 END
    FROM walk w JOIN used u ON u.part_id = w.part_id AND u.k = w.k + 1
),
last_step AS (
    SELECT w.part_id, w.q, w.lots FROM walk w
    JOIN (SELECT part_id, max(k) AS mk FROM walk GROUP BY part_id) m ON w.part_id = m.part_id AND w.k = m.mk
),
consumed AS (
    SELECT p.part_id, p.part_name, CAST(l.q AS INTEGER) AS quantity, l.lots,
           CAST(p.purchase_price * l.q AS DECIMAL(10,2)) AS total_price
    FROM spare_parts p JOIN last_step l ON p.part_id = l.part_id
)
SELECT part_id, quantity, total_price FROM consumed
