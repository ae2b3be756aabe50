-- Monthly active users minus the previous active month (0 before the first).
WITH a AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, COUNT(DISTINCT user_id) AS active_users
           FROM order_lines WHERE user_id IS NOT NULL GROUP BY 1)
SELECT period, active_users,
       CAST(active_users - COALESCE(LAG(active_users) OVER (ORDER BY period), 0) AS BIGINT) AS delta
FROM a
