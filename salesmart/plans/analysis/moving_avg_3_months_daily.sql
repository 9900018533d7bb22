WITH anchors AS (
    SELECT max(day) AS anchor_date, anchor_date - INTERVAL 3 MONTH AS moved,
           if(anchor_date = last_day(anchor_date), last_day(moved), moved) AS eve
    FROM lenient_calendar GROUP BY last_day(day)
)
SELECT known_location_id AS location_id, anchor_date, sum(line_sales) AS window_sales,
       count(DISTINCT order_date) AS selling_days, window_sales / selling_days AS moving_avg
FROM anchors JOIN lenient_orders ON order_date > eve AND order_date <= anchor_date
WHERE year >= 2021
GROUP BY known_location_id, anchor_date
