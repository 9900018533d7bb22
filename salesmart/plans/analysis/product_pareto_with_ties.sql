SELECT *, count(*) OVER at_or_above AS products_at_or_above,
       sum(sales) OVER at_or_above AS cum_sales,
       cum_sales / nullif(sum(sales) OVER (PARTITION BY state_code), 0) AS cum_share
FROM (SELECT state_code, product_id, sum(line_sales) AS sales FROM facts GROUP BY ALL)
WINDOW at_or_above AS (PARTITION BY state_code ORDER BY sales DESC RANGE UNBOUNDED PRECEDING)
