-- Takes medians with the database's own function over joined days.
WITH days AS (
  SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d FROM order_lines
),
sales AS (
  SELECT order_date AS d, sum(order_quantity * meal_price) AS revenue
  FROM order_lines JOIN meals USING (meal_id) WHERE order_quantity IS NOT NULL GROUP BY 1
),
daily AS (SELECT d, coalesce(revenue, 0) AS revenue FROM days LEFT JOIN sales USING (d)),
levels AS (
  SELECT a.d, any_value(a.revenue) AS revenue, median(b.revenue::DOUBLE) AS level
  FROM daily a JOIN daily b ON b.d BETWEEN a.d - 35 AND a.d - 1 GROUP BY a.d HAVING count(*) = 35
),
ratios AS (SELECT *, revenue::DOUBLE / level AS ratio FROM levels WHERE level > 0),
usuals AS (
  SELECT a.d, any_value(a.revenue) AS revenue, any_value(a.level) AS level, any_value(a.ratio) AS ratio,
         median(b.ratio) AS usual, list(b.ratio) AS alike
  FROM ratios a JOIN ratios b ON b.d BETWEEN a.d - 91 AND a.d - 7 AND (a.d - b.d) % 7 = 0
  GROUP BY a.d HAVING count(*) = 13
)
SELECT d AS order_date, revenue::DECIMAL(38, 2) AS revenue, usual * level AS expected_revenue,
       CASE WHEN ratio > usual THEN 'high' ELSE 'low' END AS direction
FROM usuals WHERE abs(ratio - usual) > 6 * list_median(list_transform(alike, lambda r: abs(r - usual)))
