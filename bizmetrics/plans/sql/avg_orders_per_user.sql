-- Mean distinct orders per user, rounded and truncated.
WITH uo AS (SELECT user_id, COUNT(DISTINCT order_id) AS orders FROM order_lines
           WHERE user_id IS NOT NULL GROUP BY user_id),
k AS (SELECT CAST(SUM(orders) AS HUGEINT) AS n, CAST(COUNT(*) AS HUGEINT) AS d FROM uo)
SELECT CAST(CASE WHEN d = 0 THEN NULL ELSE (200 * n + d) // (2 * d) END / 100.0 AS DECIMAL(20,2)) AS avg_orders,
       CAST(CASE WHEN d = 0 THEN NULL ELSE n // d END AS BIGINT) AS avg_orders_int
FROM k
