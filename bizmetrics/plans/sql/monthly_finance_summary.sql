-- Monthly revenue, cost, profit and margin for months with sales or purchases.
WITH rev AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS period,
         SUM(o.order_quantity * m.meal_price) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.order_quantity IS NOT NULL
  GROUP BY 1
), cost AS (
  SELECT CAST(date_trunc('month', s.stocking_date) AS DATE) AS period,
         SUM(s.stocked_quantity * m.meal_cost) AS cost
  FROM stock s JOIN meals m ON s.meal_id = m.meal_id
  WHERE s.stocked_quantity IS NOT NULL AND m.meal_cost IS NOT NULL
  GROUP BY 1
), j AS (
  SELECT COALESCE(r.period, c.period) AS period,
         CAST(COALESCE(r.revenue, 0) AS DECIMAL(38,2)) AS revenue,
         CAST(COALESCE(c.cost, 0) AS DECIMAL(38,2)) AS cost
  FROM rev r FULL JOIN cost c ON r.period = c.period
), u AS (
  SELECT *, CAST(revenue - cost AS DECIMAL(38,2)) AS profit,
         CAST((revenue - cost) * 100 AS HUGEINT) AS n, CAST(revenue * 100 AS HUGEINT) AS d
  FROM j
)
SELECT period, revenue, cost, profit,
       CAST(CASE WHEN d = 0 THEN NULL
            ELSE sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) END / 10000.0
            AS DECIMAL(38,4)) AS margin
FROM u
