SELECT *, profit / nullif(sales, 0) AS margin, sales / nullif(sum(sales) OVER (), 0) AS share,
       dense_rank() OVER (ORDER BY sales DESC) AS sales_rank,
       row_number() OVER (ORDER BY sales DESC, location_id) AS position
FROM (
    SELECT location_id, city, county, sum(line_sales) AS sales,
           coalesce(sum(line_profit), 0) AS profit, sum(quantity)::BIGINT AS quantity, count(*) AS orders
    FROM facts GROUP BY ALL
)
