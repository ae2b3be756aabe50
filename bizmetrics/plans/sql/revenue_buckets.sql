-- Users per revenue bucket split at 150 and 300.
WITH ur AS (
  SELECT o.user_id, SUM(o.order_quantity * m.meal_price) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL AND o.order_quantity IS NOT NULL
  GROUP BY o.user_id
)
SELECT CASE WHEN revenue < 150 THEN 'ingreso_bajo' WHEN revenue < 300 THEN 'ingreso_medio'
            ELSE 'ingreso_alto' END AS bucket, COUNT(*) AS users
FROM ur GROUP BY 1
