-- Revenue per user for June, July and August 2024.
WITH p AS (
  SELECT o.user_id, CAST(date_trunc('month', o.order_date) AS DATE) AS period,
         o.order_quantity * m.meal_price AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL AND o.order_quantity IS NOT NULL
    AND o.order_date >= DATE '2024-06-01' AND o.order_date < DATE '2024-09-01'
)
SELECT user_id,
       CAST(SUM(revenue) FILTER (WHERE period = DATE '2024-06-01') AS DECIMAL(38,2)) AS p_2024_06_01,
       CAST(SUM(revenue) FILTER (WHERE period = DATE '2024-07-01') AS DECIMAL(38,2)) AS p_2024_07_01,
       CAST(SUM(revenue) FILTER (WHERE period = DATE '2024-08-01') AS DECIMAL(38,2)) AS p_2024_08_01
FROM p GROUP BY user_id
