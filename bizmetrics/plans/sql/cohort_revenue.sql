-- Revenue of each registration cohort by months since registration, with running total.
WITH f AS (SELECT user_id, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS cohort
           FROM order_lines WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (
  SELECT f.cohort,
         CAST((year(o.order_date) - year(f.cohort)) * 12 + month(o.order_date) - month(f.cohort) AS INTEGER) AS months_since,
         CAST(SUM(o.order_quantity * m.meal_price) AS DECIMAL(38,2)) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id JOIN f ON o.user_id = f.user_id
  WHERE o.order_quantity IS NOT NULL
  GROUP BY 1, 2
)
SELECT cohort, months_since, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY cohort ORDER BY months_since) AS DECIMAL(38,2)) AS cumulative_revenue
FROM r
