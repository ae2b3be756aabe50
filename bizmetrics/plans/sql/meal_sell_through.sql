-- Units sold against units bought per catalogue meal and month.
WITH s AS (
  SELECT meal_id, CAST(date_trunc('month', order_date) AS DATE) AS period,
         CAST(SUM(order_quantity) AS BIGINT) AS sold_units
  FROM order_lines WHERE order_quantity IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT meal_id, CAST(date_trunc('month', stocking_date) AS DATE) AS period,
         CAST(SUM(stocked_quantity) AS BIGINT) AS bought_units
  FROM stock WHERE stocked_quantity IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT COALESCE(s.meal_id, b.meal_id) AS meal_id, COALESCE(s.period, b.period) AS period,
         COALESCE(s.sold_units, 0) AS sold_units, COALESCE(b.bought_units, 0) AS bought_units
  FROM s FULL JOIN b ON s.meal_id = b.meal_id AND s.period = b.period
)
SELECT meal_id, period, sold_units, bought_units,
       CAST(CASE WHEN bought_units = 0 THEN NULL
            ELSE sign(sold_units) * sign(bought_units)
                 * ((20000 * abs(sold_units) + abs(bought_units)) // (2 * abs(bought_units))) END / 10000.0
            AS DECIMAL(38,4)) AS sell_through
FROM j WHERE meal_id IN (SELECT meal_id FROM meals)
