WITH years AS (
    SELECT year(day) AS year, sum(allocation / dayofmonth(last_day(day))) AS weight
    FROM lenient_calendar LEFT JOIN allocations ON month_number = month(day) GROUP BY 1
),
cells AS (
    SELECT location_id, year, coalesce(sold, 0) AS actual, revenue * weight AS budget
    FROM location_sheet CROSS JOIN years
    LEFT JOIN annual_budgets USING (location_id)
    LEFT JOIN (SELECT location_id, year, sum(line_sales) AS sold FROM lenient_orders GROUP BY ALL)
        USING (location_id, year)
)
SELECT *, actual - coalesce(budget, 0) AS variance, variance / nullif(budget, 0) AS variance_pct,
       actual / nullif(budget, 0) AS achievement,
       CASE WHEN budget IS NULL THEN 'No budget'
            WHEN round(achievement, 11) >= 1 THEN 'Met / Exceeded'
            WHEN round(achievement, 11) >= 0.9 THEN 'Near target'
            ELSE 'Missed' END AS status,
       'Budget achievement: ' || round(round(100 * achievement, 9))::BIGINT || '%' AS title
FROM cells
