WITH points AS (
    SELECT dataset, label, sum(line_sales) AS sales,
           coalesce(sum(line_profit), 0) / nullif(sales, 0) AS margin
    FROM facts,
         LATERAL (VALUES ('months', strftime(order_date, '%Y-%m')),
                         ('years', strftime(order_date, '%Y')),
                         ('top_products', product_id),
                         ('top_counties', county)) AS charts (dataset, label)
    GROUP BY dataset, label
)
SELECT dataset, row_number() OVER chart AS position, label, sales, margin,
       CASE WHEN dataset = 'months'
            THEN (sales + lag(sales) OVER chart + lag(sales, 2) OVER chart) / 3 END AS moving_avg
FROM points
WINDOW chart AS (PARTITION BY dataset ORDER BY if(dataset LIKE 'top%', -sales, 0), label NULLS LAST)
QUALIFY position <= 10 OR dataset NOT LIKE 'top%'
