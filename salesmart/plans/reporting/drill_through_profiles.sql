SELECT dimension, member_id, member_name, sum(month_sales) AS sales, sum(month_profit) AS profit,
       profit / nullif(sales, 0) AS margin, sum(month_orders)::BIGINT AS orders,
       string_agg(strftime(month_start, '%Y-%m=') || month_sales, '|' ORDER BY month_start)
           AS sparkline
FROM (
    SELECT dimension, member_id, member_name, month_start, sum(line_sales) AS month_sales,
           sum(gross_profit) AS month_profit, count(*) AS month_orders
    FROM member_facts GROUP BY ALL
)
GROUP BY dimension, member_id, member_name
