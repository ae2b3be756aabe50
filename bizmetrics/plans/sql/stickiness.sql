-- Average DAU (pairs over calendar days) and its ratio to MAU per month.
WITH p AS (SELECT DISTINCT order_date, user_id FROM order_lines WHERE user_id IS NOT NULL),
m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS period,
         COUNT(*) AS pairs, COUNT(DISTINCT user_id) AS mau
  FROM p GROUP BY 1
),
d AS (SELECT *, CAST(dayofmonth(last_day(period)) AS BIGINT) AS days FROM m)
SELECT period,
       CAST((200 * pairs + days) // (2 * days) / 100.0 AS DECIMAL(20,2)) AS avg_dau,
       mau,
       CAST((20000 * pairs + days * mau) // (2 * days * mau) / 10000.0 AS DECIMAL(20,4)) AS stickiness
FROM d
