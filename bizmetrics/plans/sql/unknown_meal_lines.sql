-- Order lines whose meal is null or not in the catalogue.
SELECT o.order_date, o.user_id, o.order_id, o.meal_id, o.order_quantity, o.received_at
FROM order_lines o
WHERE o.meal_id IS NULL OR NOT EXISTS (SELECT 1 FROM meals m WHERE m.meal_id = o.meal_id)
