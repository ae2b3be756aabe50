-- Three users with most distinct orders in August of any year, with competition rank.
WITH c AS (SELECT user_id, COUNT(DISTINCT order_id) AS orders FROM order_lines
           WHERE user_id IS NOT NULL AND month(order_date) = 8 GROUP BY user_id),
r AS (SELECT user_id, orders, RANK() OVER (ORDER BY orders DESC) AS rank,
             ROW_NUMBER() OVER (ORDER BY orders DESC, user_id) AS rn FROM c)
SELECT user_id, orders, CAST(rank AS BIGINT) AS rank FROM r WHERE rn <= 3
