WITH points AS (
    SELECT state_code, sales, factor, size
    FROM members JOIN location_sheet ON dimension = 'location' AND location_id = member_id,
         LATERAL (VALUES ('population', population), ('households', households),
                         ('median_income', median_income)) AS factors (factor, size)
),
scopes AS (
    SELECT 'state' AS level, * FROM points
    UNION ALL SELECT 'total', NULL, sales, factor, size FROM points
    UNION ALL
    SELECT 'total', NULL, NULL, unnest(['population', 'households', 'median_income']), NULL
)
SELECT level, state_code, factor, count(size) AS points,
       CASE WHEN count(DISTINCT size) > 1 AND count(DISTINCT sales) FILTER (size IS NOT NULL) > 1
            THEN corr(sales, size) END AS correlation
FROM scopes GROUP BY level, state_code, factor
