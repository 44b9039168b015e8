WITH reg_dups AS (
    SELECT lower(strip_accents(reg_no)) AS k FROM vehicles WHERE reg_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1
), vin_dups AS (
    SELECT lower(strip_accents(vin)) AS k FROM vehicles WHERE vin IS NOT NULL GROUP BY 1 HAVING count(*) > 1
)
SELECT vehicle_id,
       NOT coalesce(vehicle_name IS NULL
            OR length(vehicle_name) > 25 OR length(reg_no) > 25 OR length(vin) > 25 OR length(color) > 25
            OR length(model) > 25 OR length(fuel_level) > 25 OR length(prev_service_des) > 100
            OR pur_year NOT BETWEEN 1901 AND 2155
            OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM workshop_customers WHERE customer_id IS NOT NULL))
            OR lower(strip_accents(reg_no)) IN (SELECT k FROM reg_dups)
            OR lower(strip_accents(vin)) IN (SELECT k FROM vin_dups), false) AS accepted
FROM vehicles
