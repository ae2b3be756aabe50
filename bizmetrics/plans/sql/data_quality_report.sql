-- Rows failing each defect check.
WITH o AS (
  SELECT o.*, m.meal_id IS NOT NULL AS known
  FROM order_lines o LEFT JOIN meals m ON o.meal_id = m.meal_id
), s AS (
  SELECT s.*, m.meal_id IS NOT NULL AS known
  FROM stock s LEFT JOIN meals m ON s.meal_id = m.meal_id
), od AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM order_lines)),
sd AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM stock))
SELECT 'order_lines' AS table_name, 'rows' AS check_name, (SELECT COUNT(*) FROM o) AS failing
UNION ALL SELECT 'order_lines', 'repeated_rows', (SELECT COUNT(*) FROM o) - (SELECT n FROM od)
UNION ALL SELECT 'order_lines', 'null_user', (SELECT COUNT(*) FROM o WHERE user_id IS NULL)
UNION ALL SELECT 'order_lines', 'null_meal', (SELECT COUNT(*) FROM o WHERE meal_id IS NULL)
UNION ALL SELECT 'order_lines', 'unknown_meal', (SELECT COUNT(*) FROM o WHERE meal_id IS NOT NULL AND NOT known)
UNION ALL SELECT 'order_lines', 'null_quantity', (SELECT COUNT(*) FROM o WHERE order_quantity IS NULL)
UNION ALL SELECT 'order_lines', 'nonpositive_quantity', (SELECT COUNT(*) FROM o WHERE order_quantity <= 0)
UNION ALL SELECT 'order_lines', 'late_over_7_days', (SELECT COUNT(*) FROM o WHERE CAST(received_at AS DATE) - order_date > 7)
UNION ALL SELECT 'stock', 'rows', (SELECT COUNT(*) FROM s)
UNION ALL SELECT 'stock', 'repeated_rows', (SELECT COUNT(*) FROM s) - (SELECT n FROM sd)
UNION ALL SELECT 'stock', 'not_first_of_month', (SELECT COUNT(*) FROM s WHERE day(stocking_date) <> 1)
UNION ALL SELECT 'stock', 'unknown_meal', (SELECT COUNT(*) FROM s WHERE meal_id IS NOT NULL AND NOT known)
UNION ALL SELECT 'stock', 'null_quantity', (SELECT COUNT(*) FROM s WHERE stocked_quantity IS NULL)
