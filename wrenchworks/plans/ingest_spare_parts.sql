SELECT part_id,
       NOT coalesce(part_name IS NULL OR purchase_date IS NULL OR length(part_name) > 25
            OR length(part_description) > 100 OR length(manufacturer) > 25
            OR abs(purchase_price * quantity) >= 100000000, false) AS accepted,
       quantity,
       CASE WHEN abs(purchase_price * quantity) < 100000000 THEN CAST(purchase_price * quantity AS DECIMAL(10,2)) END AS total_price
FROM spare_parts
