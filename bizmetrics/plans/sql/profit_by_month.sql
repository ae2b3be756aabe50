-- Revenue minus stock cost per month present on both sides.
WITH rev AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS period,
         SUM(o.order_quantity * m.meal_price) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.order_quantity IS NOT NULL
  GROUP BY 1
), cost AS (
  SELECT CAST(date_trunc('month', s.stocking_date) AS DATE) AS period,
         SUM(s.stocked_quantity * m.meal_cost) AS cost
  FROM stock s JOIN meals m ON s.meal_id = m.meal_id
  WHERE s.stocked_quantity IS NOT NULL AND m.meal_cost IS NOT NULL
  GROUP BY 1
)
SELECT r.period, CAST(r.revenue - c.cost AS DECIMAL(38,2)) AS profit
FROM rev r JOIN cost c ON r.period = c.period
