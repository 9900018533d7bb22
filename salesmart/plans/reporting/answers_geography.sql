WITH cities AS (
    SELECT members.*, population, 1000 * sales / nullif(population, 0) AS per_1k
    FROM members JOIN location_sheet ON dimension = 'location' AND location_id = member_id
)
SELECT 'states' AS item, row_number() OVER (ORDER BY state_name) AS position,
       NULL::VARCHAR AS member_id, state_name AS label, NULL::DOUBLE AS value
FROM location_sheet WHERE state_name IS NOT NULL GROUP BY state_name
UNION ALL
SELECT 'top_counties', row_number() OVER (ORDER BY sum(line_sales) DESC, county NULLS LAST) AS n,
       NULL, county, sum(line_sales)
FROM facts GROUP BY county QUALIFY n <= 5
UNION ALL
SELECT 'lowest_locations', row_number() OVER (ORDER BY place), member_id, member_name, sales
FROM cities WHERE place > member_count - 5
UNION ALL
SELECT 'underpenetrated', row_number() OVER (ORDER BY per_1k, member_id) AS n,
       member_id, member_name, per_1k
FROM cities WHERE population > 500000 QUALIFY n <= 4
UNION ALL
SELECT 'population_correlation', 1, NULL, NULL, nullif(corr(sales, population), 'NaN') FROM cities
