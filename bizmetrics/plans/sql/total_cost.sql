-- Cost of all stock bought: costed rows only, repeats counted.
SELECT CAST(SUM(s.stocked_quantity * m.meal_cost) AS DECIMAL(38,2)) AS cost
FROM stock s
JOIN meals m ON s.meal_id = m.meal_id
WHERE s.stocked_quantity IS NOT NULL AND m.meal_cost IS NOT NULL
