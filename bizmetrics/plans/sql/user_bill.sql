-- Everything one user paid over priced lines.
SELECT CAST(SUM(o.order_quantity * m.meal_price) AS DECIMAL(38,2)) AS revenue
FROM order_lines o
JOIN meals m ON o.meal_id = m.meal_id
WHERE o.user_id = 777000000000001 AND o.order_quantity IS NOT NULL
