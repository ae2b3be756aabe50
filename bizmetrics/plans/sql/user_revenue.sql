-- Revenue per user over priced lines.
WITH ur AS (
  SELECT o.user_id, SUM(o.order_quantity * m.meal_price) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL AND o.order_quantity IS NOT NULL
  GROUP BY o.user_id
)
SELECT user_id, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM ur
