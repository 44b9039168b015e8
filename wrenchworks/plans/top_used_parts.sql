SELECT * FROM (
    SELECT c.part_id, p.part_name, c.usage_rows,
           CAST(rank() OVER (ORDER BY c.usage_rows DESC) AS INTEGER) AS rank
    FROM (SELECT part_id, count(*) AS usage_rows FROM part_usage WHERE part_id IS NOT NULL GROUP BY part_id) c
    LEFT JOIN spare_parts p ON p.part_id = c.part_id
) WHERE rank <= 10
