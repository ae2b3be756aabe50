-- Works out the cost of the first S units bought for every total of sales S, purchase by purchase.
WITH sold AS (
  SELECT meal_id, date_trunc('month', order_date)::DATE AS period, sum(order_quantity)::BIGINT AS units_sold
  FROM order_lines SEMI JOIN meals USING (meal_id) WHERE order_quantity IS NOT NULL GROUP BY ALL
),
totals AS (
  SELECT *, greatest(sum(units_sold) OVER (PARTITION BY meal_id ORDER BY period), 0) AS s FROM sold
),
costs AS (
  SELECT meal_id, changed_at, max(meal_cost) AS cost FROM meal_updates
  WHERE op = 'upsert' AND meal_cost IS NOT NULL GROUP BY ALL
),
priced AS (
  SELECT s.meal_id, s.stocking_date AS day, s.stocked_quantity AS units, coalesce(c.cost, m.meal_cost) AS cost
  FROM (SELECT *, stocking_date::TIMESTAMP + INTERVAL 1 DAY AS day_end FROM stock WHERE stocked_quantity > 0) s
  ASOF LEFT JOIN costs c ON s.meal_id = c.meal_id AND s.day_end > c.changed_at
  LEFT JOIN meals m ON m.meal_id = s.meal_id
),
bought AS (
  SELECT meal_id, day, units, cost,
         sum(units) OVER (PARTITION BY meal_id ORDER BY day, units, cost ROWS UNBOUNDED PRECEDING) - units AS before
  FROM priced WHERE cost IS NOT NULL
),
used AS (
  SELECT t.meal_id, t.period, any_value(t.units_sold) AS units_sold, any_value(t.s) AS s,
         coalesce(sum(greatest(least(t.s - b.before, b.units), 0) * b.cost), 0) AS spent,
         any_value(t.s) - coalesce(sum(greatest(least(t.s - b.before, b.units), 0)), 0) AS unmatched,
         coalesce(sum(b.units) FILTER (WHERE b.day < t.period + INTERVAL 1 MONTH), 0) AS stocked
  FROM totals t LEFT JOIN bought b USING (meal_id) GROUP BY t.meal_id, t.period
)
SELECT meal_id, period, units_sold,
       (spent - lag(spent, 1, 0) OVER w)::DECIMAL(38, 2) AS cost_of_sales,
       (unmatched - lag(unmatched, 1, 0) OVER w)::BIGINT AS unmatched_units,
       greatest(stocked - s, 0)::BIGINT AS units_left
FROM used WINDOW w AS (PARTITION BY meal_id ORDER BY period)
