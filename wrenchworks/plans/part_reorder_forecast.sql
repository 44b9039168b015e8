WITH RECURSIVE used AS (
  SELECT part_id, quantity AS used, row_number() OVER (PARTITION BY part_id ORDER BY usage_seq) AS k FROM part_usage WHERE part_id IS NOT NULL
), walk(part_id, k, q) AS (
  SELECT part_id, CAST(0 AS BIGINT), CAST(quantity AS BIGINT) FROM spare_parts
  UNION ALL
  SELECT w.part_id, w.k + 1, w.q - u.used + CASE WHEN w.q - u.used < 10 THEN 100 ELSE 0 END
  FROM walk w JOIN used u ON u.part_id = w.part_id AND u.k = w.k + 1
), stock AS (SELECT part_id, arg_max_null(q, k) AS quantity FROM walk GROUP BY part_id),
recent AS (
  SELECT part_id, sum(quantity) / 90.0::DOUBLE AS daily_use FROM part_usage
  WHERE record_id IN (SELECT record_id FROM service_records WHERE date >= DATE '2025-01-01' - 90 AND date < DATE '2025-01-01') GROUP BY part_id
)
SELECT part_id, quantity, coalesce(daily_use, 0) AS daily_use,
       CASE WHEN quantity < 10 THEN 0 WHEN daily_use > 0 THEN (quantity - 10) / daily_use END AS days_left
FROM stock LEFT JOIN recent USING (part_id)
