-- Revenue per Monday week over June order dates of any year.
SELECT CAST(date_trunc('week', o.order_date) AS DATE) AS period,
       CAST(SUM(o.order_quantity * m.meal_price) AS DECIMAL(38,2)) AS revenue
FROM order_lines o
JOIN meals m ON o.meal_id = m.meal_id
WHERE o.order_quantity IS NOT NULL AND month(o.order_date) = 6
GROUP BY 1
