WITH RECURSIVE changes AS (
    SELECT part_id, quantity, purchase_price,
           row_number() OVER (PARTITION BY part_id ORDER BY changed_at, change_id) AS k
    FROM (SELECT DISTINCT * FROM part_stock_changes)
    WHERE part_id IN (SELECT part_id FROM spare_parts)
),
walk(part_id, k, q, price) AS (
    SELECT part_id, CAST(0 AS BIGINT), CAST(quantity AS BIGINT), purchase_price FROM spare_parts
    UNION ALL
    SELECT w.part_id, w.k + 1,
           CASE WHEN coalesce(c.quantity, w.q) < 10 THEN coalesce(c.quantity, w.q) + 100 ELSE coalesce(c.quantity, w.q) END,
           coalesce(c.purchase_price, w.price)
    FROM walk w JOIN changes c ON c.part_id = w.part_id AND c.k = w.k + 1
)
SELECT w.part_id, CAST(w.q AS INTEGER) AS quantity, w.price AS purchase_price,
       CAST(w.price * w.q AS DECIMAL(10,2)) AS total_price
FROM walk w JOIN (SELECT part_id, max(k) AS mk FROM walk GROUP BY part_id) m ON w.part_id = m.part_id AND w.k = m.mk
