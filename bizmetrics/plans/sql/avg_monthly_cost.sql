-- Mean monthly stock cost over January..August months, rounded half away from zero.
WITH t AS (
  SELECT CAST(date_trunc('month', s.stocking_date) AS DATE) AS period,
         SUM(s.stocked_quantity * m.meal_cost) AS total
  FROM stock s
  JOIN meals m ON s.meal_id = m.meal_id
  WHERE s.stocked_quantity IS NOT NULL AND m.meal_cost IS NOT NULL
  GROUP BY 1
), k AS (
  SELECT CAST(SUM(total) * 100 AS HUGEINT) AS n, CAST(COUNT(*) AS HUGEINT) AS d
  FROM t WHERE month(period) BETWEEN 1 AND 8
)
SELECT CAST(CASE WHEN d = 0 THEN NULL
            ELSE sign(n) * ((2 * abs(n) + d) // (2 * d)) END / 100.0
            AS DECIMAL(38,2)) AS avg_cost
FROM k
