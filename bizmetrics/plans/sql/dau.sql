-- Distinct users with a line per day.
SELECT order_date AS period, COUNT(DISTINCT user_id) AS active_users
FROM order_lines WHERE user_id IS NOT NULL GROUP BY 1
