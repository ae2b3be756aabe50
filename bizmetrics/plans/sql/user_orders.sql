-- Distinct orders per user.
WITH uo AS (SELECT user_id, COUNT(DISTINCT order_id) AS orders FROM order_lines
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, orders FROM uo
