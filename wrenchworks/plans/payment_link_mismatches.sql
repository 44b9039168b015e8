SELECT * FROM (
    SELECT p.payment_id, p.record_id,
           coalesce(p.vehicle_id <> r.vehicle_id, false) AS vehicle_differs,
           coalesce(p.customer_id <> r.customer_id, false) AS customer_differs
    FROM payments p JOIN service_records r ON p.record_id = r.record_id
) WHERE vehicle_differs OR customer_differs
