-- Compares the users of each week with those of the weeks around it.
WITH active AS (
  SELECT DISTINCT date_trunc('week', order_date)::DATE AS week, user_id FROM order_lines WHERE user_id IS NOT NULL
),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM active),
firsts AS (SELECT user_id, min(week) AS first FROM active GROUP BY 1),
flow AS (
  SELECT a.week, count(*) AS active_users, count(*) FILTER (WHERE a.week = f.first) AS new_users,
         count(b.user_id) AS retained_users, count(n.user_id) AS stay
  FROM active a JOIN firsts f USING (user_id)
  LEFT JOIN active b ON b.user_id = a.user_id AND b.week = a.week - 7
  LEFT JOIN active n ON n.user_id = a.user_id AND n.week = a.week + 7
  GROUP BY 1
)
SELECT w.week AS period, coalesce(f.active_users, 0) AS active_users, coalesce(f.new_users, 0) AS new_users,
       coalesce(f.retained_users, 0) AS retained_users,
       coalesce(f.active_users - f.new_users - f.retained_users, 0) AS resurrected_users,
       coalesce(p.active_users - p.stay, 0) AS lost_users,
       round(f.stay::DECIMAL(38, 12) / f.active_users, 2)::DECIMAL(20, 2) AS retention_rate
FROM weeks w LEFT JOIN flow f ON f.week = w.week LEFT JOIN flow p ON p.week = w.week - 7
