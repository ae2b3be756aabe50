-- Active users per month split into new, retained and resurrected.
WITH act AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS period, user_id FROM order_lines WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(period) AS first_period FROM act GROUP BY user_id),
l AS (
  SELECT a.period,
         CASE WHEN a.period = f.first_period THEN 'new'
              WHEN p.user_id IS NOT NULL THEN 'retained'
              ELSE 'resurrected' END AS state
  FROM act a JOIN f ON a.user_id = f.user_id
  LEFT JOIN act p ON p.user_id = a.user_id
                 AND p.period = CAST(a.period - INTERVAL 1 MONTH AS DATE)
)
SELECT period,
       COUNT(*) FILTER (WHERE state = 'new') AS new_users,
       COUNT(*) FILTER (WHERE state = 'retained') AS retained_users,
       COUNT(*) FILTER (WHERE state = 'resurrected') AS resurrected_users
FROM l GROUP BY period
