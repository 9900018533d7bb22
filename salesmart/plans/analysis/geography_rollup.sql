SELECT *, 1000 * sales / nullif(population, 0) AS sales_per_1k,
       sales / nullif(households, 0) AS sales_per_household
FROM (
    SELECT CASE grouping(state_code, county, location_id)
               WHEN 0 THEN 'location' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'total'
           END AS level,
           state_code, county, location_id, coalesce(sum(sold), 0) AS sales,
           count(sold) AS locations_sold_in,
           sum(population)::BIGINT AS population, sum(households)::BIGINT AS households
    FROM location_sheet
    LEFT JOIN (SELECT location_id, sum(line_sales) AS sold FROM lenient_orders GROUP BY 1)
        USING (location_id)
    GROUP BY ROLLUP (state_code, county, location_id)
)
