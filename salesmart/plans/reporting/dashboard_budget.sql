WITH months AS (
    SELECT month_number, format('{}-{:02d}', range, month_number) AS month
    FROM range(2021, 2023), months_of_year
),
cells AS (
    SELECT location_id, strftime(order_date, '%Y-%m') AS month, line_sales AS actual,
           NULL::DOUBLE AS budget
    FROM facts WHERE year IN (2021, 2022)
    UNION ALL
    SELECT location_id, month, NULL, revenue::DOUBLE * allocation
    FROM annual_budgets, months LEFT JOIN allocations USING (month_number)
),
points (dataset, label, city, sold, planned) AS (
    SELECT 'location', location_id, location_name, sum(actual), sum(budget)
    FROM cells JOIN location_sheet USING (location_id) GROUP BY ALL
    UNION ALL SELECT 'month', month, NULL, sum(actual), sum(budget)
              FROM months LEFT JOIN cells USING (month) GROUP BY month
    UNION ALL SELECT 'total', 'all', NULL, sum(actual), sum(budget) FROM cells
)
SELECT dataset, label, city, coalesce(sold, 0) AS actual, coalesce(planned, 0) AS budget,
       actual / nullif(budget, 0) AS achievement,
       dataset = 'location' AND achievement IS NOT NULL AND row_number() OVER (
           PARTITION BY dataset ORDER BY round(achievement, 12) NULLS LAST, label
       ) <= 15 AS in_lowest15
FROM points
