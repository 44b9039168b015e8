WITH c AS (SELECT DISTINCT * FROM part_stock_changes WHERE purchase_price IS NOT NULL),
c1 AS (SELECT part_id, changed_at, max_by(purchase_price, change_id) AS price FROM c GROUP BY ALL),
u AS (
  SELECT u.part_id, u.loaded_at, u.quantity, coalesce(c1.price, s.purchase_price) AS price
  FROM part_usage u JOIN spare_parts s USING (part_id)
  ASOF LEFT JOIN c1 ON u.part_id = c1.part_id AND u.loaded_at >= c1.changed_at
)
SELECT part_id, date_trunc('month', loaded_at AT TIME ZONE 'UTC')::DATE AS month, sum(quantity) AS used, sum(quantity * price) AS cost FROM u GROUP BY ALL
