-- Users per exact number of orders.
WITH uo AS (SELECT user_id, COUNT(DISTINCT order_id) AS orders FROM order_lines
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT orders AS bin, COUNT(*) AS users FROM uo GROUP BY 1
