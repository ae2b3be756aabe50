-- New users per month of their earliest order.
WITH f AS (SELECT user_id, MIN(order_date) AS d FROM order_lines
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(date_trunc('month', d) AS DATE) AS period, COUNT(*) AS new_users
FROM f GROUP BY 1
