SELECT team_id, part_id, count(*) AS usage_rows, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM part_usage GROUP BY team_id, part_id
