-- Adds every valid landed line to the tables at once and reports from the result.
WITH landed_orders AS (
  WITH fd AS (
    SELECT l.*, CASE WHEN suffix(l.line, chr(13)) THEN l.line[:length(l.line) - 1] ELSE l.line END AS t
    FROM landing_lines l
    JOIN (SELECT file_name, MIN(landed_at) AS landed_at FROM landing_lines WHERE source = 'orders' GROUP BY 1) f
      ON l.file_name = f.file_name AND l.landed_at = f.landed_at
    WHERE l.source = 'orders'
  ),
  p AS (
    SELECT file_name, line_no, t,
           regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}),([0-9]+),([0-9]+),([0-9]+),(-?[0-9]+)$',
                          ['d', 'u', 'o', 'm', 'q']) AS g
    FROM fd WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2},[0-9]+,[0-9]+,[0-9]+,-?[0-9]+')
  ), c AS (
    SELECT file_name, line_no, try_strptime(g.d, '%Y-%m-%d')::DATE AS order_date,
           TRY_CAST(g.u AS BIGINT) AS user_id, TRY_CAST(g.o AS BIGINT) AS order_id,
           TRY_CAST(g.m AS BIGINT) AS meal_id, TRY_CAST(g.q AS INTEGER) AS order_quantity
    FROM p
  )
  SELECT * FROM c
  WHERE order_date IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL
    AND meal_id IS NOT NULL AND order_quantity IS NOT NULL
),
landed_stock AS (
  WITH fd AS (
    SELECT l.*, CASE WHEN suffix(l.line, chr(13)) THEN l.line[:length(l.line) - 1] ELSE l.line END AS t
    FROM landing_lines l
    JOIN (SELECT file_name, MIN(landed_at) AS landed_at FROM landing_lines WHERE source = 'stock' GROUP BY 1) f
      ON l.file_name = f.file_name AND l.landed_at = f.landed_at
    WHERE l.source = 'stock'
  ),
  p AS (
    SELECT file_name, line_no,
           regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}),([0-9]+),(-?[0-9]+)$', ['d', 'm', 'q']) AS g
    FROM fd WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2},[0-9]+,-?[0-9]+')
  ), c AS (
    SELECT file_name, line_no, try_strptime(g.d, '%Y-%m-%d')::DATE AS stocking_date,
           TRY_CAST(g.m AS BIGINT) AS meal_id, TRY_CAST(g.q AS INTEGER) AS stocked_quantity
    FROM p
  )
  SELECT * FROM c WHERE stocking_date IS NOT NULL AND meal_id IS NOT NULL AND stocked_quantity IS NOT NULL
),
landed_meals AS (
  WITH fd AS (
    SELECT l.*, CASE WHEN suffix(l.line, chr(13)) THEN l.line[:length(l.line) - 1] ELSE l.line END AS t
    FROM landing_lines l
    JOIN (SELECT file_name, MIN(landed_at) AS landed_at FROM landing_lines WHERE source = 'meals' GROUP BY 1) f
      ON l.file_name = f.file_name AND l.landed_at = f.landed_at
    WHERE l.source = 'meals'
  ),
  p AS (
    SELECT file_name, line_no,
           regexp_extract(t, '^([0-9]+),(|''(?:[^'']|'''')*''),([0-9]+(?:\.[0-9]{1,2})?),(|[0-9]+(?:\.[0-9]{1,2})?)$',
                          ['i', 'e', 'p', 'c']) AS g
    FROM fd
    WHERE regexp_full_match(t, '([0-9]+),(|''(?:[^'']|'''')*''),([0-9]+(?:\.[0-9]{1,2})?),(|[0-9]+(?:\.[0-9]{1,2})?)')
  ), c AS (
    SELECT file_name, line_no, TRY_CAST(g.i AS BIGINT) AS meal_id,
           CASE WHEN g.e = '' THEN NULL ELSE replace(g.e[2:length(g.e) - 1], '''''', '''') END AS eatery,
           TRY_CAST(g.p AS DECIMAL(12,2)) AS meal_price,
           CASE WHEN g.c = '' THEN NULL ELSE TRY_CAST(g.c AS DECIMAL(12,2)) END AS meal_cost,
           g.c = '' AS no_cost
    FROM p
  ), v AS (
    SELECT * FROM c WHERE meal_id IS NOT NULL AND meal_price IS NOT NULL AND (no_cost OR meal_cost IS NOT NULL)
  )
  SELECT meal_id, eatery, meal_price, meal_cost FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY meal_id ORDER BY file_name DESC, line_no DESC) AS rn FROM v
  ) WHERE rn = 1
),
lines AS (
  SELECT order_date, order_id, meal_id, order_quantity FROM (SELECT DISTINCT * FROM order_lines)
  UNION ALL SELECT order_date, order_id, meal_id, order_quantity FROM landed_orders
),
purchases AS (
  SELECT stocking_date, meal_id, stocked_quantity FROM stock
  UNION ALL SELECT stocking_date, meal_id, stocked_quantity FROM landed_stock
),
catalogue AS (
  SELECT meal_id, meal_price, meal_cost FROM meals
  UNION ALL SELECT meal_id, meal_price, meal_cost FROM landed_meals ANTI JOIN meals USING (meal_id)
),
sales AS (
  SELECT date_trunc('month', order_date)::DATE AS period, sum(order_quantity * meal_price) AS revenue,
         count(DISTINCT order_id) AS orders
  FROM lines JOIN catalogue USING (meal_id) WHERE order_quantity IS NOT NULL GROUP BY 1
),
costs AS (
  SELECT date_trunc('month', stocking_date)::DATE AS period, sum(stocked_quantity * meal_cost) AS cost
  FROM purchases JOIN catalogue USING (meal_id) WHERE stocked_quantity * meal_cost IS NOT NULL GROUP BY 1
)
SELECT period, coalesce(revenue, 0)::DECIMAL(38, 2) AS revenue, coalesce(cost, 0)::DECIMAL(38, 2) AS cost,
       (coalesce(revenue, 0) - coalesce(cost, 0))::DECIMAL(38, 2) AS profit, coalesce(orders, 0) AS orders
FROM sales FULL JOIN costs USING (period)
