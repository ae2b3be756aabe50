-- Users per order-count bucket split at 8 and 15.
WITH uo AS (SELECT user_id, COUNT(DISTINCT order_id) AS orders FROM order_lines
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CASE WHEN orders < 8 THEN 'pedido_bajo' WHEN orders < 15 THEN 'pedido_medio'
            ELSE 'pedido_alto' END AS bucket, COUNT(*) AS users
FROM uo GROUP BY 1
