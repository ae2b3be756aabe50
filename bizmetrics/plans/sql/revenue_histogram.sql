-- Users per revenue rounded half away from zero to the nearest hundred.
WITH ur AS (
  SELECT o.user_id, SUM(o.order_quantity * m.meal_price) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL AND o.order_quantity IS NOT NULL
  GROUP BY o.user_id
),
c AS (SELECT CAST(revenue * 100 AS HUGEINT) AS cents FROM ur)
SELECT CAST(sign(cents) * ((abs(cents) + 5000) // 10000) * 100 AS DECIMAL(38,0)) AS bin,
       COUNT(*) AS users
FROM c GROUP BY 1
