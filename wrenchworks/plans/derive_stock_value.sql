SELECT part_id, quantity, CAST(purchase_price * quantity AS DECIMAL(10,2)) AS total_price FROM spare_parts
