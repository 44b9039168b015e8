SELECT part_id, q AS quantity, CAST(purchase_price * q AS DECIMAL(10,2)) AS total_price
FROM (SELECT part_id, purchase_price, CASE WHEN quantity < 10 THEN quantity + 100 ELSE quantity END AS q FROM spare_parts)
