-- Looks up each line's last catalogue change before the day after its order date.
WITH usable AS (
    SELECT * FROM meal_updates WHERE op = 'delete' OR meal_price IS NOT NULL
),
settled AS (
    SELECT meal_id, changed_at,
           CASE WHEN bool_or(op = 'delete') THEN NULL ELSE max(meal_price) END AS price
    FROM usable GROUP BY meal_id, changed_at
),
asked AS (
    SELECT l.meal_id, l.order_date, l.order_quantity AS q, m.meal_price AS listed, m.meal_id IS NOT NULL AS known,
           l.order_date::TIMESTAMP + INTERVAL 1 DAY AS day_end
    FROM order_lines l LEFT JOIN meals m USING (meal_id)
    WHERE l.order_quantity IS NOT NULL
),
priced AS (
    SELECT a.*, CASE WHEN s.changed_at IS NOT NULL THEN s.price ELSE a.listed END AS price
    FROM asked a ASOF LEFT JOIN settled s ON a.meal_id = s.meal_id AND a.day_end > s.changed_at
)
SELECT date_trunc('month', order_date)::DATE AS period,
       coalesce(sum(q * price), 0)::DECIMAL(38, 2) AS revenue,
       coalesce(sum(q * listed), 0)::DECIMAL(38, 2) AS catalogue_revenue,
       count(*) FILTER (WHERE price IS NULL) AS unpriced_lines
FROM priced GROUP BY 1
