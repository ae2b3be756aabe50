-- Valid order lines of each file's first delivery, typed.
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
