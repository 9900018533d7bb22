SELECT (SELECT count(*) FROM facts WHERE line_profit < 0) AS loss_orders,
       count(*) FILTER (dimension = 'product' AND profit < 0) AS loss_products,
       min(sales) FILTER (dimension = 'product') AS min_product_sales,
       max(share) FILTER (dimension = 'customer' AND place = 1) AS max_customer_share,
       sum(share) FILTER (dimension = 'location' AND place <= 10) AS top10_location_share,
       min(margin) FILTER (dimension = 'salesperson') AS min_team_margin,
       max(margin) FILTER (dimension = 'salesperson') AS max_team_margin,
       avg(margin) FILTER (dimension = 'salesperson') AS avg_team_margin,
       count(*) FILTER (dimension = 'salesperson' AND sales_2022 > sales_2021) AS growers,
       (SELECT avg(revenue) FROM annual_budgets) AS avg_annual_budget
FROM members
