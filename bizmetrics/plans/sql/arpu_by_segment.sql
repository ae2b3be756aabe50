-- Mean revenue per user for each current segment.
WITH ur AS (
  SELECT o.user_id, SUM(o.order_quantity * m.meal_price) AS revenue
  FROM order_lines o JOIN meals m ON o.meal_id = m.meal_id
  WHERE o.user_id IS NOT NULL AND o.order_quantity IS NOT NULL
  GROUP BY o.user_id
),
cur AS (
  SELECT user_id, segment FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
                                 ORDER BY updated_at DESC, segment DESC NULLS LAST) AS rn
    FROM user_segments) WHERE rn = 1
),
k AS (
  SELECT c.segment, COUNT(*) AS users, CAST(SUM(ur.revenue) * 100 AS HUGEINT) AS n
  FROM ur LEFT JOIN cur c ON ur.user_id = c.user_id GROUP BY c.segment
)
SELECT segment, users,
       CAST(sign(n) * ((2 * abs(n) + users) // (2 * users)) / 100.0 AS DECIMAL(38,2)) AS arpu
FROM k
