SELECT customer_id, customer_name FROM workshop_customers
WHERE contains(lower(strip_accents(customer_name)), lower(strip_accents('Rao')))
