-- Stock cost per restaurant for November and December 2024.
WITH p AS (
  SELECT m.eatery, CAST(date_trunc('month', s.stocking_date) AS DATE) AS period,
         s.stocked_quantity * m.meal_cost AS cost
  FROM stock s JOIN meals m ON s.meal_id = m.meal_id
  WHERE s.stocked_quantity IS NOT NULL AND m.meal_cost IS NOT NULL
    AND s.stocking_date >= DATE '2024-11-01' AND s.stocking_date < DATE '2025-01-01'
)
SELECT eatery,
       CAST(SUM(cost) FILTER (WHERE period = DATE '2024-11-01') AS DECIMAL(38,2)) AS p_2024_11_01,
       CAST(SUM(cost) FILTER (WHERE period = DATE '2024-12-01') AS DECIMAL(38,2)) AS p_2024_12_01
FROM p GROUP BY eatery
