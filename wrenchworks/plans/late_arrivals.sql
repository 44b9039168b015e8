SELECT 'service_records' AS table_name, record_id AS row_key, date AS business_date, loaded_at,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - date AS INTEGER) AS days_late
FROM service_records
WHERE date IS NOT NULL AND CAST(timezone('UTC', loaded_at) AS DATE) - date > 7
UNION ALL
SELECT 'payments', payment_id, payment_date, loaded_at,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - payment_date AS INTEGER)
FROM payments
WHERE payment_date IS NOT NULL AND CAST(timezone('UTC', loaded_at) AS DATE) - payment_date > 7
