WITH history AS (SELECT * FROM facts WHERE year IN (2021, 2022)),
locations AS (
    SELECT location_id, greatest(coalesce(sum(line_sales), 0) / 2, 0) AS annual_budget
    FROM location_sheet LEFT JOIN history USING (location_id) GROUP BY location_id
),
weights AS (
    SELECT month_number,
           coalesce(sum(line_sales), 0) / (SELECT nullif(sum(line_sales), 0) FROM history) AS weight
    FROM months_of_year LEFT JOIN history USING (month_number) GROUP BY month_number
)
SELECT location_id, 2023::BIGINT AS year, month_number, annual_budget, weight,
       annual_budget * weight AS proposed_budget, (revenue * allocation)::DOUBLE AS current_budget
FROM locations CROSS JOIN weights
LEFT JOIN annual_budgets USING (location_id) LEFT JOIN allocations USING (month_number)
