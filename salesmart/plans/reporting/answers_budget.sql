WITH cells AS (
    SELECT location_id, month_number, line_sales AS actual, NULL AS budget
    FROM facts WHERE year IN (2021, 2022)
    UNION ALL
    SELECT location_id, month_number, NULL, 2 * revenue * allocation
    FROM annual_budgets, allocations
),
locations AS (
    SELECT count(actual) > 0 AS has_sales,
           coalesce(sum(actual), 0) / nullif(sum(budget), 0) AS achievement
    FROM cells GROUP BY location_id
)
SELECT 'achievement' AS item, 1::BIGINT AS position, NULL::BIGINT AS month_number,
       coalesce(sum(actual), 0) / nullif(sum(budget), 0) AS value
FROM cells
UNION ALL SELECT 'locations_above', 1, NULL, count(*) FROM locations WHERE achievement >= 1
UNION ALL SELECT 'locations_below', 1, NULL, count(*) FROM locations WHERE achievement < 1
UNION ALL SELECT 'locations_no_budget', 1, NULL, count(*)
          FROM locations WHERE has_sales AND achievement IS NULL
UNION ALL SELECT 'min_achievement', 1, NULL, min(achievement) FROM locations
UNION ALL
SELECT 'largest_variance', row_number() OVER (ORDER BY miss DESC, month_number) AS n,
       month_number, miss
FROM (
    SELECT month_number, abs(coalesce(sum(actual), 0) - coalesce(sum(budget), 0)) AS miss
    FROM months_of_year LEFT JOIN cells USING (month_number) GROUP BY month_number
)
QUALIFY n <= 3
