-- Per month: restaurants, revenue, top-10 revenue, its share and the Herfindahl index.
WITH e AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS period, m.eatery,
         SUM(o.order_quantity * m.meal_price) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.order_quantity IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY period ORDER BY revenue DESC, eatery ASC NULLS FIRST) AS rn FROM e
), t AS (
  SELECT period, COUNT(*) AS eateries,
         CAST(SUM(revenue) * 100 AS HUGEINT) AS total_c,
         CAST(SUM(revenue) FILTER (WHERE rn <= 10) * 100 AS HUGEINT) AS top_c,
         SUM(CAST(revenue * 100 AS HUGEINT) * CAST(revenue * 100 AS HUGEINT)) AS sq
  FROM r GROUP BY period
)
SELECT period, eateries, CAST(total_c / 100.0 AS DECIMAL(38,2)) AS revenue,
       CAST(top_c / 100.0 AS DECIMAL(38,2)) AS top_revenue,
       CAST(CASE WHEN total_c = 0 THEN NULL ELSE sign(top_c) * sign(total_c)
            * ((20000 * abs(top_c) + abs(total_c)) // (2 * abs(total_c))) END / 10000.0 AS DECIMAL(38,4)) AS top_share,
       CAST(CASE WHEN total_c = 0 THEN NULL ELSE (20000 * sq + total_c * total_c) // (2 * total_c * total_c) END / 10000.0
            AS DECIMAL(38,4)) AS hhi
FROM t
