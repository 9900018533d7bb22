SELECT order_date, state_code, count(*) AS orders, sum(quantity)::BIGINT AS quantity,
       sum(line_sales) AS sales
FROM lenient_orders GROUP BY ALL
