WITH counted AS (
    SELECT 'state' AS level, state_code, month_number AS month, line_sales
    FROM facts WHERE year IN (2021, 2022)
    UNION ALL SELECT 'total', NULL, month_number, line_sales FROM facts WHERE year IN (2021, 2022)
    UNION ALL SELECT 'total', NULL, NULL, NULL
)
SELECT level, state_code, month_number, sum(if(month = month_number, line_sales, 0)) AS sales,
       sales / nullif(sum(line_sales), 0) AS actual_share, allocation::DOUBLE AS allocation,
       actual_share - allocation AS gap
FROM counted, months_of_year LEFT JOIN allocations USING (month_number)
GROUP BY level, state_code, month_number, allocation
