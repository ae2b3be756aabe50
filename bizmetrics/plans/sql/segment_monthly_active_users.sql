-- Monthly active users and priced revenue per current segment.
WITH cur AS (
  SELECT user_id, segment, updated_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
                                 ORDER BY updated_at DESC, segment DESC NULLS LAST) AS rn
    FROM user_segments) WHERE rn = 1
),
l AS (
  SELECT o.user_id, CAST(date_trunc('month', o.order_date) AS DATE) AS period,
         CASE WHEN o.order_quantity IS NOT NULL THEN o.order_quantity * m.meal_price END AS revenue
  FROM order_lines o LEFT JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL
)
SELECT c.segment, l.period, COUNT(DISTINCT l.user_id) AS active_users,
       CAST(COALESCE(SUM(l.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM l LEFT JOIN cur c ON l.user_id = c.user_id
GROUP BY 1, 2
