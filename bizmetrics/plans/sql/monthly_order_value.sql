-- Revenue over distinct orders per month, rounded half away from zero to cents.
WITH p AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS period,
         SUM(o.order_quantity * m.meal_price) AS revenue, COUNT(DISTINCT o.order_id) AS orders
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.order_quantity IS NOT NULL
  GROUP BY 1
), k AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS c FROM p)
SELECT period, CAST(revenue AS DECIMAL(38,2)) AS revenue, orders,
       CAST(sign(c) * ((2 * abs(c) + orders) // (2 * orders)) / 100.0 AS DECIMAL(38,2)) AS order_value
FROM k
