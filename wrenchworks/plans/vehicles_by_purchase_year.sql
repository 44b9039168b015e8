SELECT vehicle_id, customer_id, vehicle_name, pur_year FROM vehicles WHERE pur_year = 2023
