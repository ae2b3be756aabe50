-- Active users of each registration cohort by months since registration.
WITH act AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS period, user_id FROM order_lines WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(period) AS cohort FROM act GROUP BY user_id),
c AS (
  SELECT f.cohort,
         CAST((year(a.period) - year(f.cohort)) * 12 + month(a.period) - month(f.cohort) AS INTEGER) AS months_since,
         COUNT(*) AS users
  FROM act a JOIN f ON a.user_id = f.user_id
  GROUP BY 1, 2
),
s AS (SELECT cohort, users AS cohort_size FROM c WHERE months_since = 0)
SELECT c.cohort, c.months_since, c.users, s.cohort_size,
       CAST((20000 * c.users + s.cohort_size) // (2 * s.cohort_size) / 10000.0 AS DECIMAL(20,4)) AS rate
FROM c JOIN s ON c.cohort = s.cohort
