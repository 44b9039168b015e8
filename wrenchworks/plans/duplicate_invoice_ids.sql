SELECT invoice_id, count(*) AS payment_count FROM payments
WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
