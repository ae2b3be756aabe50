-- New users per month and the running total of registered users.
WITH f AS (SELECT user_id, MIN(order_date) AS d FROM order_lines
           WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT CAST(date_trunc('month', d) AS DATE) AS period, COUNT(*) AS new_users
      FROM f GROUP BY 1)
SELECT period, new_users,
       CAST(SUM(new_users) OVER (ORDER BY period) AS BIGINT) AS total_users
FROM r
