-- Units, revenue and distinct users of each meal per month over priced lines.
SELECT o.meal_id, CAST(date_trunc('month', o.order_date) AS DATE) AS period,
       CAST(SUM(o.order_quantity) AS BIGINT) AS units,
       CAST(SUM(o.order_quantity * m.meal_price) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT o.user_id) AS users
FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
WHERE o.order_quantity IS NOT NULL
GROUP BY 1, 2
