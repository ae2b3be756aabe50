-- One-row unit-economics report.
WITH ur AS (
  SELECT o.user_id, SUM(o.order_quantity * m.meal_price) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL AND o.order_quantity IS NOT NULL
  GROUP BY o.user_id
), uo AS (SELECT user_id, COUNT(DISTINCT order_id) AS orders FROM order_lines
           WHERE user_id IS NOT NULL GROUP BY user_id), q AS (
  SELECT COUNT(*) AS n, CAST(SUM(revenue) * 100 AS HUGEINT) AS total_c,
         quantile_cont(CAST(revenue * 100 AS BIGINT), 0.25) AS p25c,
         quantile_cont(CAST(revenue * 100 AS BIGINT), 0.5) AS p50c,
         quantile_cont(CAST(revenue * 100 AS BIGINT), 0.75) AS p75c
  FROM ur
),
a AS (SELECT CAST(sign(total_c) * ((2 * abs(total_c) + n) // (2 * n)) / 100.0 AS DECIMAL(38,2)) AS arpu FROM q),
o AS (SELECT CAST((200 * SUM(orders) + COUNT(*)) // (2 * COUNT(*)) / 100.0 AS DECIMAL(20,2)) AS avg_orders FROM uo),
i AS (SELECT COUNT(*) FILTER (WHERE revenue * 100 > p25c AND revenue * 100 < p75c) AS users_in_iqr FROM ur, q),
x AS (SELECT COUNT(*) FILTER (WHERE revenue * 100 < p25c - 1.5 * (p75c - p25c)
                              OR revenue * 100 > p75c + 1.5 * (p75c - p25c)) AS outliers FROM ur, q)
SELECT q.n AS paying_users, a.arpu, o.avg_orders,
       CAST(total_c AS DOUBLE) / 100.0 / n AS mean, p25c / 100.0 AS p25, p50c / 100.0 AS p50,
       p75c / 100.0 AS p75, i.users_in_iqr, x.outliers,
       CASE WHEN total_c > CAST(p50c AS DECIMAL(38,4)) * n THEN 'positive'
            WHEN total_c < CAST(p50c AS DECIMAL(38,4)) * n THEN 'negative'
            WHEN q.n > 0 THEN 'symmetric' END AS skew
FROM q, a, o, i, x
