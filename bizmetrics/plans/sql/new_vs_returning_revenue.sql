-- Monthly revenue from users in their registration month versus the others.
WITH f AS (SELECT user_id, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS reg
           FROM order_lines WHERE user_id IS NOT NULL GROUP BY user_id),
p AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS period, o.user_id,
         o.order_quantity * m.meal_price AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL AND o.order_quantity IS NOT NULL
)
SELECT p.period,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE p.period = f.reg), 0) AS DECIMAL(38,2)) AS new_revenue,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE p.period <> f.reg), 0) AS DECIMAL(38,2)) AS returning_revenue
FROM p JOIN f ON p.user_id = f.user_id
GROUP BY p.period
