-- Customers of each restaurant and month, per quarter, who order again the next month.
WITH visits AS (
  SELECT DISTINCT m.eatery, CAST(date_trunc('month', l.order_date) AS DATE) AS mon, l.user_id
  FROM order_lines l JOIN meals m USING (meal_id) WHERE l.user_id IS NOT NULL
),
active AS (
  SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS mon, user_id FROM order_lines WHERE user_id IS NOT NULL
),
told AS (
  SELECT v.eatery, CAST(date_trunc('quarter', v.mon) AS DATE) AS period,
         EXISTS (SELECT 1 FROM active a WHERE a.user_id = v.user_id AND a.mon = v.mon + INTERVAL 1 MONTH) AS again,
         EXISTS (SELECT 1 FROM visits b WHERE b.user_id = v.user_id AND b.mon = v.mon + INTERVAL 1 MONTH
                 AND b.eatery IS NOT DISTINCT FROM v.eatery) AS back
  FROM visits v
),
counted AS (
  SELECT eatery, period, COUNT(*) AS n, COUNT(*) FILTER (again) AS retained, COUNT(*) FILTER (back) AS returned
  FROM told GROUP BY eatery, period
)
SELECT eatery, period, n AS customer_months, retained, returned,
       CAST((200 * retained + n) // (2 * n) / 100.0 AS DECIMAL(20,2)) AS retention_rate,
       CAST((200 * returned + n) // (2 * n) / 100.0 AS DECIMAL(20,2)) AS return_rate
FROM counted
