WITH paid AS (
  SELECT date_trunc('month', payment_date)::DATE AS month, coalesce(sum(service_cost + material_cost), 0) AS revenue,
         coalesce(sum(round(1.18 * service_cost + 1.18 * material_cost, 2) - service_cost - material_cost), 0) AS tax
  FROM payments p LEFT JOIN service_records r USING (record_id) WHERE payment_date IS NOT NULL GROUP BY 1
), prices AS (
  SELECT part_id, changed_at, max_by(purchase_price, change_id) AS price FROM part_stock_changes WHERE purchase_price IS NOT NULL GROUP BY ALL
), parts AS (
  SELECT date_trunc('month', u.loaded_at AT TIME ZONE 'UTC')::DATE AS month, sum(u.quantity * coalesce(c.price, s.purchase_price)) AS parts_cost
  FROM part_usage u JOIN spare_parts s USING (part_id) ASOF LEFT JOIN prices c ON u.part_id = c.part_id AND u.loaded_at >= c.changed_at GROUP BY 1
), latest AS (
  SELECT m.month, c.emp_id, arg_max({'pay': c.hourly_pay}, (c.changed_at, c.change_id)).pay AS pay
  FROM paid m JOIN employee_pay_changes c ON c.changed_at AT TIME ZONE 'UTC' < m.month + INTERVAL 1 MONTH GROUP BY ALL
), wages AS (
  SELECT m.month, coalesce(sum(182 * CASE WHEN l.emp_id IS NULL THEN e.hourly_pay ELSE l.pay END), 0) AS payroll
  FROM paid m CROSS JOIN employees e LEFT JOIN latest l ON l.month = m.month AND l.emp_id = e.emp_id GROUP BY 1
)
SELECT month, revenue, tax, coalesce(parts_cost, 0) AS parts_cost, payroll, revenue - coalesce(parts_cost, 0) - payroll AS profit
FROM paid LEFT JOIN parts USING (month) JOIN wages USING (month)
