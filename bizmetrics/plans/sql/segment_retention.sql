-- Next-month retention per current segment and month.
WITH cur AS (
  SELECT user_id, segment FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
                                 ORDER BY updated_at DESC, segment DESC NULLS LAST) AS rn
    FROM user_segments) WHERE rn = 1
), act AS (
  SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS period, user_id
  FROM order_lines WHERE user_id IS NOT NULL
), r AS (
  SELECT c.segment, a.period, COUNT(*) AS active_users, COUNT(b.user_id) AS retained_users
  FROM act a
  LEFT JOIN cur c ON a.user_id = c.user_id
  LEFT JOIN act b ON a.user_id = b.user_id AND b.period = CAST(a.period + INTERVAL 1 MONTH AS DATE)
  GROUP BY 1, 2
)
SELECT segment, period, active_users, retained_users,
       CAST((200 * retained_users + active_users) // (2 * active_users) / 100.0 AS DECIMAL(20,2)) AS retention_rate
FROM r
