SELECT (SELECT count(*) FROM order_rows) AS raw_rows, count(*) AS clean_rows,
       min(order_date) AS first_date, max(order_date) AS last_date,
       strftime(last_date, '%m-%d') != '12-31' AS last_year_partial,
       (SELECT count(*) FROM customer_sheet) AS customer_ids,
       (SELECT count(DISTINCT customer_name) FROM customer_sheet) AS customer_names,
       (SELECT count(*) FROM location_sheet) AS cities,
       (SELECT count(DISTINCT state_name) FROM location_sheet) AS states,
       (SELECT count(DISTINCT county) FROM location_sheet) AS counties,
       (SELECT count(location_id) FROM budget_sheet) AS budget_ids,
       (SELECT count(location_id) FROM budget_sheet ANTI JOIN location_sheet USING (location_id))
           AS budget_orphans,
       (SELECT coalesce(sum(allocation), 0) FROM budget_sheet WHERE month_number IS NOT NULL)
           ::DOUBLE AS allocation_sum
FROM clean_orders
