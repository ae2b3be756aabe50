-- Distinct orders per month over all lines and their growth; previous is 1 first.
WITH a AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, COUNT(DISTINCT order_id) AS orders
           FROM order_lines GROUP BY 1),
b AS (SELECT period, orders AS v, COALESCE(LAG(orders) OVER (ORDER BY period), 1) AS p FROM a)
SELECT period, v AS orders, CAST(p AS BIGINT) AS previous, CAST(sign(v - p) * ((200 * abs(v - p) + p) // (2 * p)) / 100.0 AS DECIMAL(20,2)) AS growth
FROM b
