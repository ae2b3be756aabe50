-- Adds up both years side by side.
WITH named AS (
  SELECT meal_id, meal_price, meal_cost, upper(replace(trim(eatery, ' '), 'ß', 'SS')) AS eatery FROM meals
),
booked AS (
  SELECT eatery, order_date AS day, order_quantity * meal_price AS revenue, 0 AS cost
  FROM order_lines JOIN named USING (meal_id) WHERE order_quantity IS NOT NULL
  UNION ALL
  SELECT eatery, stocking_date, 0, stocked_quantity * meal_cost
  FROM stock JOIN named USING (meal_id) WHERE stocked_quantity IS NOT NULL AND meal_cost IS NOT NULL
),
years AS (
  SELECT eatery, year(day) AS year, sum(revenue) AS revenue, sum(cost) AS cost, sum(revenue) - sum(cost) AS profit
  FROM booked WHERE year(day) IN (2023, 2024) GROUP BY 1, 2
)
SELECT n.eatery, n.revenue::DECIMAL(38, 2) AS revenue, n.cost::DECIMAL(38, 2) AS cost, n.profit::DECIMAL(38, 2) AS profit,
       rank() OVER (ORDER BY n.profit DESC) AS rank, p.profit::DECIMAL(38, 2) AS previous_profit
FROM years n LEFT JOIN years p ON n.eatery IS NOT DISTINCT FROM p.eatery AND p.year = 2023
WHERE n.year = 2024
