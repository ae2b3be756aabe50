-- Users outside the 1.5 x IQR fences.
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
),
f AS (SELECT p75c - p25c AS iqr_c, p25c - 1.5 * (p75c - p25c) AS lo_c,
             p75c + 1.5 * (p75c - p25c) AS hi_c FROM q)
SELECT ur.user_id, CAST(ur.revenue AS DECIMAL(38,2)) AS revenue, iqr_c / 100.0 AS iqr,
       lo_c / 100.0 AS lower_fence, hi_c / 100.0 AS upper_fence
FROM ur, f
WHERE ur.revenue * 100 < lo_c OR ur.revenue * 100 > hi_c
