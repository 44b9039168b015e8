WITH v AS (
  SELECT s.record_id, s.vehicle_id, s.date, o.odometer_reading AS kms,
    lead(s.record_id) OVER w AS next_id, lead(s.date) OVER w AS next_date, lead(o.odometer_reading) OVER w AS next_kms
  FROM service_records s LEFT JOIN odometer_readings o USING (record_id)
  WHERE s.vehicle_id IS NOT NULL AND s.date IS NOT NULL
  WINDOW w AS (PARTITION BY s.vehicle_id ORDER BY s.date, s.record_id)
), d AS (
  SELECT v.record_id, v.vehicle_id, v.date, coalesce(v.next_date, DATE '2025-01-01') - v.date AS days,
    CASE WHEN next_id IS NULL THEN b.kms_driven ELSE next_kms END - kms AS kms, next_id IS NULL AS latest
  FROM v LEFT JOIN vehicles b ON v.vehicle_id = b.vehicle_id
)
SELECT *, latest AND (days > 180 OR coalesce(kms > 5000, false)) AS overdue FROM d
