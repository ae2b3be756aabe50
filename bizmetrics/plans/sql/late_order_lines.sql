-- Order lines received more than seven days after the order date.
SELECT order_date, user_id, order_id, meal_id, received_at,
       CAST(CAST(received_at AS DATE) - order_date AS INTEGER) AS delay_days
FROM order_lines
WHERE CAST(received_at AS DATE) - order_date > 7
