WITH v AS (SELECT *, coalesce(pur_year >= 2018, false) AS fresh, lower(strip_accents(reg_no)) AS r, lower(strip_accents(vin)) AS n FROM vehicles),
taken AS (SELECT r FROM v WHERE r IS NOT NULL GROUP BY r HAVING count(*) > 1),
used AS (SELECT n FROM v WHERE n IS NOT NULL GROUP BY n HAVING count(*) > 1)
SELECT vehicle_id,
       vehicle_name IS NOT NULL
       AND coalesce(greatest(length(vehicle_name), length(reg_no), length(vin), length(color), length(model), length(fuel_level)), 0) <= 25
       AND coalesce(length(prev_service_des), 0) <= 100
       AND pur_year BETWEEN 1901 AND 2155
       AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM workshop_customers))
       AND (r IS NULL OR r NOT IN (FROM taken)) AND (n IS NULL OR n NOT IN (FROM used)) AS accepted
FROM v WHERE fresh
