WITH based AS (
    SELECT *, max(month_start) OVER (PARTITION BY basis) AS latest_month
    FROM (SELECT 'orders' AS basis, * FROM lenient_orders UNION ALL SELECT 'facts', * FROM facts)
)
SELECT basis, period, state_code, count(*) AS orders, sum(line_sales) AS sales,
       coalesce(sum(total_cost), 0) AS cost, count(DISTINCT customer_id) AS active_customers,
       count(*) FILTER (unmatched_ids > 0) AS unmatched_orders
FROM based CROSS JOIN (VALUES ('all'), ('2022'), ('latest_month')) periods(period)
WHERE CASE period WHEN 'all' THEN true WHEN '2022' THEN year = 2022
      ELSE month_start = latest_month END
GROUP BY ALL
