WITH period AS (
    SELECT max(day) AS as_of, sum(allocation / dayofmonth(last_day(day))) AS weight
    FROM (
        SELECT unnest(generate_series(
            date_trunc('year', max(order_date)), max(order_date), INTERVAL 1 DAY))::DATE AS day
        FROM lenient_orders
    )
    LEFT JOIN allocations ON month_number = month(day)
    HAVING count(*) > 0
),
sold AS (
    SELECT location_id, sum(line_sales) AS sales
    FROM lenient_orders JOIN period ON year = year(as_of) GROUP BY location_id
)
SELECT location_id, as_of, coalesce(sales, 0) AS actual, revenue * weight AS budget,
       actual / nullif(budget, 0) AS achievement,
       CASE WHEN budget IS NULL THEN 'No budget'
            WHEN round(achievement, 11) >= 1 THEN 'Met / Exceeded'
            WHEN round(achievement, 11) >= 0.9 THEN 'Near target'
            ELSE 'Missed' END AS status
FROM period, location_sheet
LEFT JOIN sold USING (location_id) LEFT JOIN annual_budgets USING (location_id)
