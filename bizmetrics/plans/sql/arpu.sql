-- Mean revenue per user, rounded half away from zero to cents.
WITH ur AS (
  SELECT o.user_id, SUM(o.order_quantity * m.meal_price) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL AND o.order_quantity IS NOT NULL
  GROUP BY o.user_id
),
k AS (SELECT CAST(SUM(revenue) * 100 AS HUGEINT) AS n, CAST(COUNT(*) AS HUGEINT) AS d FROM ur)
SELECT CAST(CASE WHEN d = 0 THEN NULL ELSE sign(n) * ((2 * abs(n) + d) // (2 * d)) END / 100.0
            AS DECIMAL(38,2)) AS arpu
FROM k
