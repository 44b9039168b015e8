SELECT record_id, DATE '2025-01-01' AS delivery_date, kms_driven AS odometer_reading,
       (SELECT count(*) FROM payments p WHERE p.record_id = r.record_id AND upper(payment_status) = 'PENDING') AS invoices_paid
FROM service_records r LEFT JOIN vehicles v USING (vehicle_id) WHERE delivery_date IS NULL
