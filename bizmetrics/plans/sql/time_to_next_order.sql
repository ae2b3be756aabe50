-- Looks up for every number of days how many waits lasted that long.
WITH days AS (SELECT DISTINCT user_id, order_date AS d FROM order_lines WHERE user_id IS NOT NULL),
waits AS (
  SELECT d = min(d) OVER (PARTITION BY user_id) AS after_first, d,
         lead(d) OVER (PARTITION BY user_id ORDER BY d) AS next, (SELECT max(d) FROM days) AS last
  FROM days
),
lasted AS (SELECT after_first, coalesce(next, last) - d AS days, next IS NOT NULL AS returned FROM waits),
curve AS (
  SELECT g.after_first, g.days,
         (SELECT count(*) FROM lasted l WHERE l.after_first = g.after_first AND l.days >= g.days) AS waiting, g.returned
  FROM (SELECT after_first, days, count(*) AS returned FROM lasted WHERE returned GROUP BY ALL) g
)
SELECT after_first, days::INTEGER AS days, waiting, returned,
       product(1 - returned / waiting) OVER (PARTITION BY after_first ORDER BY days) AS share_not_returned
FROM curve
