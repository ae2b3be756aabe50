-- Three users with most distinct orders per month, with competition rank.
WITH c AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, user_id,
                  COUNT(DISTINCT order_id) AS orders
           FROM order_lines WHERE user_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY period ORDER BY orders DESC) AS rank,
             ROW_NUMBER() OVER (PARTITION BY period ORDER BY orders DESC, user_id) AS rn FROM c)
SELECT period, user_id, orders, CAST(rank AS BIGINT) AS rank FROM r WHERE rn <= 3
