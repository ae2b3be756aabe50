-- Monthly active users, growth, decline and alert flag.
WITH a AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, COUNT(DISTINCT user_id) AS active_users
           FROM order_lines WHERE user_id IS NOT NULL GROUP BY 1),
b AS (SELECT period, active_users AS v,
             COALESCE(LAG(active_users) OVER (ORDER BY period), 1) AS p FROM a),
c AS (SELECT period, v, p, CAST(sign(v - p) * ((200 * abs(v - p) + p) // (2 * p)) / 100.0 AS DECIMAL(20,2)) AS growth FROM b)
SELECT period, v AS active_users, growth, v < p AS declined,
       CASE WHEN growth <= -0.05 THEN 'red' WHEN growth <= -0.02 THEN 'yellow' ELSE 'none' END AS flag
FROM c
