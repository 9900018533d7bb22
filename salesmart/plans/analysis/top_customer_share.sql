SELECT location_id, count(*) AS customers, sum(bought) AS sales,
       count(*) FILTER (place <= 10) AS top_customers,
       sum(bought) FILTER (place <= 10) AS top_sales, top_sales / nullif(sales, 0) AS top_share
FROM (
    SELECT location_id, sum(line_sales) AS bought,
           rank() OVER (PARTITION BY location_id ORDER BY sum(line_sales) DESC) AS place
    FROM facts GROUP BY location_id, customer_id
)
GROUP BY location_id
