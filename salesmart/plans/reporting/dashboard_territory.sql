SELECT location_id, location_name AS city, latitude, longitude, population, sales, margin,
       1000 * sales / nullif(population, 0) AS sales_per_1k, sales_rank,
       place <= 15 AS in_top15, place > member_count - 10 AS in_bottom10,
       CASE WHEN count(DISTINCT population) OVER () > 1
             AND count(DISTINCT sales) FILTER (population IS NOT NULL) OVER () > 1
            THEN corr(sales, population) OVER () END AS population_corr
FROM members JOIN location_sheet ON dimension = 'location' AND location_id = member_id
