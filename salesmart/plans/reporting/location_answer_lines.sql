WITH entries AS (
    SELECT location_id, 'revenue' AS line, NULL AS label, sum(line_sales) AS sales, 1 AS place
    FROM facts GROUP BY location_id
    UNION ALL
    SELECT location_id, 'products', coalesce(product_name, product_id), sum(line_sales),
           row_number() OVER (PARTITION BY location_id ORDER BY sum(line_sales) DESC, product_id)
    FROM facts GROUP BY location_id, product_id, product_name
    UNION ALL
    SELECT location_id, 'days', strftime(order_date, '%d-%b-%Y'), sum(line_sales),
           row_number() OVER (PARTITION BY location_id ORDER BY sum(line_sales) DESC, order_date)
    FROM facts GROUP BY location_id, order_date
),
shown AS (
    SELECT *, format('${:,}', if(abs(sales) % 2 = 0.5, trunc(sales), round(sales))::BIGINT) AS text
    FROM entries
)
SELECT location_id, max(text) FILTER (line = 'revenue') AS revenue,
       string_agg(label || ' (' || text || ')', ', ' ORDER BY place)
           FILTER (line = 'products' AND place <= 10) AS top_products,
       string_agg(label || ' (' || text || ')', ', ' ORDER BY place)
           FILTER (line = 'days' AND place <= 3) AS biggest_days
FROM shown GROUP BY location_id
