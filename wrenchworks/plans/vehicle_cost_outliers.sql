WITH rates AS (
  SELECT v.vehicle_id, upper(trim(v.model)) AS model, sum(s.service_cost + s.material_cost)::DOUBLE * 1000 / any_value(v.kms_driven)::DOUBLE AS rate
  FROM vehicles v JOIN service_records s USING (vehicle_id)
  WHERE v.model IS NOT NULL AND v.kms_driven > 0 GROUP BY ALL HAVING rate IS NOT NULL
), limits AS (
  SELECT model, quantile_cont(rate, 0.5) AS model_median,
         quantile_cont(rate, 0.75) + 3 * (quantile_cont(rate, 0.75) - quantile_cont(rate, 0.25)) AS model_limit
  FROM rates GROUP BY model
)
SELECT vehicle_id, model, rate AS cost_per_1000_km, model_median, model_limit FROM rates JOIN limits USING (model) WHERE rate > model_limit
