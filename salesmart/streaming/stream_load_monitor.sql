SELECT load_date, sheet_name, count(*) AS row_count,
       count(*) FILTER (row_id NOT IN (SELECT row_id FROM complete_rows)) AS incomplete_rows,
       count(*) FILTER (row_id NOT IN (SELECT row_id FROM usable_rows)) AS unusable_rows,
       count(*) FILTER (load_date - order_date > 7) AS late_rows,
       max(load_date - order_date) AS max_delay_days
FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_date FROM order_rows)
GROUP BY load_date, sheet_name
