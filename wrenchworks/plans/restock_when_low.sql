SELECT part_id, CASE WHEN quantity < 10 THEN quantity + 100 ELSE quantity END AS quantity FROM spare_parts
