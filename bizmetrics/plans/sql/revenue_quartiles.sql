-- Mean and interpolated quartiles of revenue per user.
WITH ur AS (
  SELECT o.user_id, SUM(o.order_quantity * m.meal_price) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL AND o.order_quantity IS NOT NULL
  GROUP BY o.user_id
), q AS (
  SELECT COUNT(*) AS n, CAST(SUM(revenue) * 100 AS HUGEINT) AS total_c,
         quantile_cont(CAST(revenue * 100 AS BIGINT), 0.25) AS p25c,
         quantile_cont(CAST(revenue * 100 AS BIGINT), 0.5) AS p50c,
         quantile_cont(CAST(revenue * 100 AS BIGINT), 0.75) AS p75c
  FROM ur
)
SELECT CAST(total_c AS DOUBLE) / 100.0 / n AS mean, p25c / 100.0 AS p25, p50c / 100.0 AS p50,
       p75c / 100.0 AS p75
FROM q
