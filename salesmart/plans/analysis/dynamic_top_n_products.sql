SELECT range AS top_n, ranked.*, 'Top ' || range || ' products by sales' AS title
FROM range(5, 30, 5)
JOIN (
    SELECT county, product_id, product_name, sum(line_sales) AS sales,
           dense_rank() OVER (PARTITION BY county ORDER BY sum(line_sales) DESC) AS sales_rank
    FROM facts GROUP BY county, product_id, product_name
) AS ranked ON sales_rank <= range
