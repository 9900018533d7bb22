WITH periods AS (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, max(day) AS period_end
    FROM lenient_calendar, unnest(['month', 'quarter', 'year']) AS grains (grain)
    GROUP BY ALL
),
stretches AS (
    SELECT grain, period_start, 'cy' AS side, period_start AS first, period_end AS last FROM periods
    UNION ALL
    SELECT grain, period_start, 'py', period_start - INTERVAL 1 YEAR,
           if(period_end = last_day(period_end),
              last_day(period_end - INTERVAL 1 YEAR), period_end - INTERVAL 1 YEAR)
    FROM periods
)
SELECT known_product_id AS product_id, grain, period_start,
       sum(line_sales) FILTER (side = 'cy') AS cy_sales,
       sum(line_sales) FILTER (side = 'py') AS py_sales,
       coalesce(cy_sales, 0) - nullif(py_sales, 0) AS change, change / py_sales AS growth
FROM stretches JOIN lenient_orders ON order_date BETWEEN first AND last
WHERE year >= 2021
GROUP BY known_product_id, grain, period_start
