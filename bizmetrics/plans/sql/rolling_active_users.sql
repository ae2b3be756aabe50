-- Counts distinct users anew in every window of 28 days.
WITH active AS (SELECT DISTINCT order_date AS day, user_id FROM order_lines WHERE user_id IS NOT NULL),
days AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS period FROM active
),
counted AS (
  SELECT period, count(DISTINCT user_id) FILTER (WHERE day = period) AS daily_users, count(DISTINCT user_id) AS active_users
  FROM days LEFT JOIN active ON day BETWEEN period - 27 AND period GROUP BY period
)
SELECT period, daily_users, active_users,
       CASE WHEN active_users > 0 THEN round(daily_users::DECIMAL(38, 12) / active_users, 4)::DECIMAL(20, 4) END AS stickiness
FROM counted
