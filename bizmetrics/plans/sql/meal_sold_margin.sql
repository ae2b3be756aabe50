-- Revenue minus the cost of the units sold, per meal and month.
WITH sold AS (
  SELECT m.meal_id, CAST(date_trunc('month', l.order_date) AS DATE) AS period, l.order_quantity AS q, m.meal_price AS price, m.meal_cost AS cost
  FROM order_lines l JOIN meals m ON m.meal_id = l.meal_id
  WHERE l.order_quantity IS NOT NULL
)
SELECT meal_id, period, CAST(SUM(q) AS BIGINT) AS units,
       CAST(SUM(q * price) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(q * cost) AS DECIMAL(38,2)) AS sold_cost,
       CAST(SUM(q * (price - cost)) AS DECIMAL(38,2)) AS margin
FROM sold GROUP BY meal_id, period
