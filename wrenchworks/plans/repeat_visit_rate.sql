WITH v AS (SELECT * FROM service_records WHERE vehicle_id IS NOT NULL AND date IS NOT NULL),
n AS (
  SELECT upper(trim(service_type)) AS service_type, date,
    lead(date) OVER (PARTITION BY vehicle_id ORDER BY date, record_id) AS next_date
  FROM v
)
SELECT service_type, count(*) AS visits, count(*) FILTER (next_date - date <= 30) AS repeated,
  count(*) FILTER (next_date - date <= 30) / count(*)::DOUBLE AS rate
FROM n GROUP BY service_type
