-- Joins each order's meals with themselves.
WITH items AS (
    SELECT DISTINCT order_id, meal_id FROM order_lines SEMI JOIN meals USING (meal_id)
),
pairs AS (
    SELECT a.meal_id, b.meal_id AS companion_id, count(*) AS orders_together
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.meal_id <> b.meal_id
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY meal_id ORDER BY orders_together DESC, companion_id) AS place,
           rank() OVER (PARTITION BY meal_id ORDER BY orders_together DESC) AS rank
    FROM pairs
),
orders AS (SELECT meal_id, count(*) AS n FROM items GROUP BY meal_id)
SELECT p.meal_id, p.companion_id, p.orders_together, p.rank,
       round(p.orders_together::DECIMAL(38, 12) / o.n, 4)::DECIMAL(20, 4) AS share
FROM placed p JOIN orders o USING (meal_id) WHERE p.place <= 5
