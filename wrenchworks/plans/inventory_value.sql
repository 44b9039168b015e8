SELECT CAST(sum(purchase_price * quantity) AS DECIMAL(20,2)) AS inventory_value FROM spare_parts
