WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', date)::DATE AS month
  FROM service_records WHERE customer_id IS NOT NULL AND date IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS everyone FROM c GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_later, count(*) AS customers, count(*) / any_value(everyone)::DOUBLE AS share
FROM m JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY ALL
