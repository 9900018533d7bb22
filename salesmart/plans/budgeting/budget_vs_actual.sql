SELECT location_id, year, month_number, actual, budget::DOUBLE AS budget,
       actual::DOUBLE - budget::DOUBLE AS variance
FROM (
    SELECT location_id, year, month_number, sum(line_sales) AS actual
    FROM facts WHERE year IN (2021, 2022) GROUP BY ALL
)
FULL JOIN (
    SELECT location_id, range AS year, month_number, revenue * allocation AS budget
    FROM annual_budgets, allocations, range(2021, 2023)
) USING (location_id, year, month_number)
