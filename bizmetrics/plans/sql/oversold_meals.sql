-- Meal-months where units ordered exceed units bought.
WITH ord AS (
  SELECT o.meal_id, CAST(date_trunc('month', o.order_date) AS DATE) AS period,
         CAST(SUM(o.order_quantity) AS BIGINT) AS ordered_units
  FROM order_lines o
  WHERE o.order_quantity IS NOT NULL AND o.meal_id IN (SELECT meal_id FROM meals)
  GROUP BY 1, 2
), st AS (
  SELECT meal_id, CAST(date_trunc('month', stocking_date) AS DATE) AS period,
         CAST(SUM(stocked_quantity) AS BIGINT) AS stocked_units
  FROM stock WHERE stocked_quantity IS NOT NULL
  GROUP BY 1, 2
)
SELECT o.meal_id, o.period, o.ordered_units,
       COALESCE(s.stocked_units, 0) AS stocked_units,
       o.ordered_units - COALESCE(s.stocked_units, 0) AS shortfall
FROM ord o LEFT JOIN st s ON o.meal_id = s.meal_id AND o.period = s.period
WHERE o.ordered_units > COALESCE(s.stocked_units, 0)
