SELECT location_id, location_name AS city, county, state_code, state_name, latitude, longitude,
       population, households, median_income,
       CASE WHEN population < 150000 THEN 'Small (<150K)'
            WHEN population < 500000 THEN 'Mid (150-500K)'
            WHEN population >= 500000 THEN 'Large (500K+)' END AS population_tier
FROM location_sheet
