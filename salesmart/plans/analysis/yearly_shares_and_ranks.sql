SELECT *, sales / nullif(sum(sales) OVER peers, 0) AS share,
       dense_rank() OVER (peers ORDER BY sales DESC) AS sales_rank,
       dense_rank() OVER (peers ORDER BY profit DESC) AS profit_rank
FROM (
    SELECT dimension, year, member_id, sum(line_sales) AS sales, sum(gross_profit) AS profit
    FROM member_facts GROUP BY ALL
)
WINDOW peers AS (PARTITION BY dimension, year)
