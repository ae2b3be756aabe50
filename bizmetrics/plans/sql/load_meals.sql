-- Valid catalogue lines, one per meal: the highest file name, then line number, wins.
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
