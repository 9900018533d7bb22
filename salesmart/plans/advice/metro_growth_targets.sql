WITH places AS (
    SELECT location_id, location_name AS city, population, coalesce(sales_2022, 0) AS sales
    FROM location_sheet LEFT JOIN members ON dimension = 'location' AND member_id = location_id
    WHERE population > 0
),
targets AS (
    SELECT *, 1000 * sales / population AS sales_per_1k,
           1000 * sum(sales) OVER () / sum(population) OVER () AS target_per_1k,
           greatest(target_per_1k * population / 1000 - sales, 0) AS shortfall
    FROM places
)
SELECT *, row_number() OVER (ORDER BY shortfall DESC, location_id) AS position
FROM targets WHERE population > 500000
