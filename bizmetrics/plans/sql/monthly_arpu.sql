-- Revenue per month over its distinct paying users.
WITH p AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS period,
         SUM(o.order_quantity * m.meal_price) AS revenue, COUNT(DISTINCT o.user_id) AS users
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL AND o.order_quantity IS NOT NULL
  GROUP BY 1
), k AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS c FROM p)
SELECT period, CAST(revenue AS DECIMAL(38,2)) AS revenue, users, arpu
FROM (SELECT *, CAST(sign(c) * ((2 * abs(c) + users) // (2 * users)) / 100.0 AS DECIMAL(38,2)) AS arpu FROM k)
