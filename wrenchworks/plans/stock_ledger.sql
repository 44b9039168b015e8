WITH RECURSIVE used AS (
    SELECT part_id, usage_seq, quantity AS used, row_number() OVER (PARTITION BY part_id ORDER BY usage_seq, quantity) AS k
    FROM part_usage WHERE part_id IS NOT NULL
),
walk(part_id, usage_seq, used, k, stock, restocked) AS (
    SELECT part_id, NULL::BIGINT, NULL::INT, 0::BIGINT, quantity::BIGINT, false FROM spare_parts
    UNION ALL
    SELECT w.part_id, u.usage_seq, u.used, u.k, w.stock - u.used + CASE WHEN w.stock - u.used < 10 THEN 100 ELSE 0 END,
           coalesce(w.stock - u.used < 10, false)
    FROM walk w JOIN used u ON u.part_id = w.part_id AND u.k = w.k + 1
)
SELECT usage_seq, part_id, used, stock, restocked FROM walk WHERE k > 0
