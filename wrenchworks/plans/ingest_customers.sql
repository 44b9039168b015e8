SELECT customer_id,
       NOT (customer_name IS NULL OR contact_number IS NULL OR dob IS NULL OR address IS NULL OR emailid IS NULL
            OR length(customer_name) > 50 OR length(address) > 1000 OR length(emailid) > 25
            OR customer_id IN (SELECT customer_id FROM workshop_customers GROUP BY customer_id HAVING count(*) > 1)) AS accepted
FROM workshop_customers
