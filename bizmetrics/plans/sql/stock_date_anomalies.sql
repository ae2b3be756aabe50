-- Stock rows not dated on the first of a month.
SELECT stocking_date, meal_id, stocked_quantity,
       CAST(date_trunc('month', stocking_date) AS DATE) AS period
FROM stock WHERE day(stocking_date) <> 1
