SELECT upper(trim(service_type)) AS service_type, count(*) AS visits,
       avg(delivery_date - date) AS avg_days,
       count(*) FILTER (WHERE delivery_date - date < 0) AS early_deliveries
FROM service_records WHERE date IS NOT NULL AND delivery_date IS NOT NULL
GROUP BY upper(trim(service_type))
