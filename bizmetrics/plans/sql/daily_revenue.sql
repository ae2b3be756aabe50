-- Revenue, units and distinct orders per order date over priced lines.
SELECT o.order_date,
       CAST(SUM(o.order_quantity * m.meal_price) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(o.order_quantity) AS BIGINT) AS units,
       COUNT(DISTINCT o.order_id) AS orders
FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
WHERE o.order_quantity IS NOT NULL
GROUP BY o.order_date
