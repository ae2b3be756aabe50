-- Distinct (month, user) pairs.
WITH act AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS period, user_id FROM order_lines WHERE user_id IS NOT NULL)
SELECT period, user_id FROM act
