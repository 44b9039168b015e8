WITH v AS (SELECT date, greatest(date, delivery_date) AS gone, delivery_date IS NOT NULL AS leaves FROM service_records WHERE date IS NOT NULL),
e AS (SELECT date AS day, 1 AS a, 0 AS d FROM v UNION ALL SELECT gone, 0, 1 FROM v WHERE leaves),
s AS (SELECT day, sum(a)::BIGINT AS arrived, sum(d)::BIGINT AS delivered FROM e GROUP BY day)
SELECT day, arrived, delivered, sum(arrived - delivered) OVER (ORDER BY day)::BIGINT AS in_shop FROM s
