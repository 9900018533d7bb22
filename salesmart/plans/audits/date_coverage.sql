WITH span AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day
    FROM clean_orders
),
years AS (SELECT year(day) AS year, count(*) AS span_days FROM span GROUP BY 1),
covered AS (
    SELECT location_id, year, min(order_date) AS first_date, max(order_date) AS last_date,
           count(*) AS orders, count(DISTINCT order_date) AS days_with_sales
    FROM clean_orders GROUP BY GROUPING SETS ((location_id, year), (year))
)
SELECT covered.*, span_days, days_with_sales / span_days AS coverage,
       span_days < dayofyear(make_date(year, 12, 31)) AS is_partial_year
FROM covered JOIN years USING (year)
