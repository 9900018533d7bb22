WITH selections(selection) AS (
    VALUES ('winter'), ('spring'), ('aprils')
),
days AS (
    SELECT selection, day FROM selections CROSS JOIN lenient_calendar
    WHERE CASE selection WHEN 'winter' THEN day BETWEEN '2021-12-15' AND '2022-03-10'
                         WHEN 'spring' THEN day BETWEEN '2023-03-20' AND '2023-06-20'
                         ELSE month(day) = 4 END
),
lines AS (
    SELECT selection, known_location_id AS location_id, line_sales
    FROM lenient_orders JOIN days ON day = order_date
    UNION ALL BY NAME
    SELECT selection, location_id, revenue::DOUBLE * allocation / dayofmonth(last_day(day)) AS planned
    FROM annual_budgets CROSS JOIN days JOIN allocations ON month_number = month(day)
    UNION ALL BY NAME SELECT selection, location_id FROM selections CROSS JOIN location_sheet
    UNION ALL BY NAME SELECT selection FROM selections
),
cells AS (
    SELECT selection, location_id, coalesce(sum(line_sales), 0) AS actual, fsum(planned) AS budget
    FROM lines GROUP BY selection, ROLLUP (location_id)
    HAVING location_id IS NOT NULL OR grouping(location_id) = 1
)
SELECT *, actual - coalesce(budget, 0) AS variance, variance / nullif(budget, 0) AS variance_pct,
       actual / nullif(budget, 0) AS achievement,
       CASE WHEN budget IS NULL THEN 'No budget'
            WHEN round(achievement, 11) >= 1 THEN 'Met / Exceeded'
            WHEN round(achievement, 11) >= 0.9 THEN 'Near target'
            ELSE 'Missed' END AS status
FROM cells
