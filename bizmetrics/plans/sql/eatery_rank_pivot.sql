-- Restaurant rank per quarter for Q2 to Q4 2024, every restaurant with lines a row.
WITH eu AS (
  SELECT m.eatery, CAST(date_trunc('quarter', o.order_date) AS DATE) AS period,
         COUNT(DISTINCT o.user_id) AS users
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL
  GROUP BY 1, 2
), r AS (SELECT eatery, period, users,
                CAST(RANK() OVER (PARTITION BY period ORDER BY users DESC) AS BIGINT) AS rank FROM eu)
SELECT eatery,
       MAX(rank) FILTER (WHERE period = DATE '2024-04-01') AS p_2024_04_01,
       MAX(rank) FILTER (WHERE period = DATE '2024-07-01') AS p_2024_07_01,
       MAX(rank) FILTER (WHERE period = DATE '2024-10-01') AS p_2024_10_01
FROM r GROUP BY eatery
