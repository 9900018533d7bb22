SELECT location_id, order_date, sales, avg(sales) OVER same_year AS daily_avg,
       sales / nullif(daily_avg, 0) AS ratio
FROM (
    SELECT known_location_id AS location_id, order_date, sum(line_sales) AS sales
    FROM lenient_orders GROUP BY 1, 2
)
WINDOW same_year AS (PARTITION BY location_id, year(order_date))
QUALIFY sales * count(*) OVER same_year > 2 * sum(sales) OVER same_year
