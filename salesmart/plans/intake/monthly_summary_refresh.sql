WITH early_orders AS (
    SELECT * FROM complete_rows WHERE loaded_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)
),
earlier AS (
    SELECT location_id, date_trunc('month', order_date)::DATE AS month_start,
           count(*) AS old_orders, sum(line_sales) AS old_sales
    FROM early_orders GROUP BY ALL
),
later AS (
    SELECT location_id, month_start, count(*) AS new_orders, sum(line_sales) AS new_sales
    FROM clean_orders GROUP BY ALL
)
SELECT location_id, month_start,
       CASE WHEN old_orders IS NULL THEN 'insert' WHEN new_orders IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       old_orders, old_sales, new_orders, new_sales
FROM earlier FULL JOIN later USING (location_id, month_start)
WHERE old_orders IS DISTINCT FROM new_orders OR old_sales IS DISTINCT FROM new_sales
