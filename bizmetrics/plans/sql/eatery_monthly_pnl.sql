-- Revenue, cost and profit per restaurant and month on either side.
WITH rev AS (
  SELECT m.eatery, CAST(date_trunc('month', o.order_date) AS DATE) AS period,
         SUM(o.order_quantity * m.meal_price) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.order_quantity IS NOT NULL
  GROUP BY 1, 2
), cost AS (
  SELECT m.eatery, CAST(date_trunc('month', s.stocking_date) AS DATE) AS period,
         SUM(s.stocked_quantity * m.meal_cost) AS cost
  FROM stock s JOIN meals m ON s.meal_id = m.meal_id
  WHERE s.stocked_quantity IS NOT NULL AND m.meal_cost IS NOT NULL
  GROUP BY 1, 2
)
SELECT COALESCE(r.eatery, c.eatery) AS eatery, COALESCE(r.period, c.period) AS period,
       CAST(COALESCE(r.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(COALESCE(c.cost, 0) AS DECIMAL(38,2)) AS cost,
       CAST(COALESCE(r.revenue, 0) - COALESCE(c.cost, 0) AS DECIMAL(38,2)) AS profit
FROM rev r FULL JOIN cost c
  ON r.eatery IS NOT DISTINCT FROM c.eatery AND r.period = c.period
