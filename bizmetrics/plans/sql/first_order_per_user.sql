-- Earliest and latest order date and distinct orders of every user.
SELECT user_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       COUNT(DISTINCT order_id) AS orders
FROM order_lines WHERE user_id IS NOT NULL GROUP BY user_id
