-- Five meals with the most revenue, ties to the smaller id.
SELECT o.meal_id, any_value(m.eatery) AS eatery,
       CAST(SUM(o.order_quantity) AS BIGINT) AS units,
       CAST(SUM(o.order_quantity * m.meal_price) AS DECIMAL(38,2)) AS revenue
FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
WHERE o.order_quantity IS NOT NULL
GROUP BY o.meal_id
ORDER BY revenue DESC, o.meal_id
LIMIT 5
