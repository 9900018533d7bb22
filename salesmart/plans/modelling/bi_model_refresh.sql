WITH actuals AS (
    SELECT CASE WHEN year >= 2021 THEN month_start END AS month_start, count(*) AS orders,
           sum(line_sales) AS sales, sum(total_cost) AS cost,
           count(*) FILTER (unmatched_ids > 0) AS unmatched_orders
    FROM lenient_orders GROUP BY 1
),
months AS (
    SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS days
    FROM lenient_calendar GROUP BY 1
)
SELECT month_start, coalesce(orders, 0) AS orders, coalesce(sales, 0) AS sales,
       coalesce(cost, 0) AS cost, coalesce(unmatched_orders, 0) AS unmatched_orders,
       (SELECT sum(revenue) FROM annual_budgets) * allocation * days
           / dayofmonth(last_day(month_start)) AS budget
FROM months FULL JOIN actuals USING (month_start)
LEFT JOIN allocations ON month_number = month(month_start)
