SELECT payment_id, record_id, invoice_id, payment_date FROM payments
WHERE upper(payment_status) = 'PENDING'
