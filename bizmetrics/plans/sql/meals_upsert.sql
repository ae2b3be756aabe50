-- The catalogue after its change feed: latest change per meal, deletes remove.
WITH u AS (
  SELECT * FROM meal_updates WHERE op = 'delete' OR meal_price IS NOT NULL
), c AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY meal_id
      ORDER BY changed_at DESC, (op = 'delete') DESC, meal_price DESC NULLS LAST,
               meal_cost DESC NULLS LAST, eatery DESC NULLS LAST) AS rn
    FROM u) WHERE rn = 1
)
SELECT m.meal_id, m.eatery, m.meal_price, m.meal_cost
FROM meals m WHERE m.meal_id NOT IN (SELECT meal_id FROM c)
UNION ALL
SELECT meal_id, eatery, CAST(meal_price AS DECIMAL(12,2)), CAST(meal_cost AS DECIMAL(12,2))
FROM c WHERE op <> 'delete'
