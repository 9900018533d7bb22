WITH points AS (
    SELECT location_id, coalesce(sales, 0) AS sales, ln(population) AS u, ln(median_income) AS v
    FROM (SELECT * FROM location_sheet WHERE population > 0 AND median_income > 0)
    LEFT JOIN members ON dimension = 'location' AND member_id = location_id
),
training AS (SELECT u, v, ln(sales) AS y FROM points WHERE sales > 0),
-- The slope of income is the slope on that part of income which population does not explain.
unexplained AS (SELECT *, v - regr_slope(v, u) OVER () * u AS w FROM training),
income AS (
    SELECT CASE WHEN count(DISTINCT u) > 1 AND max(w) - min(w) > 1e-9 THEN regr_slope(y, w) END AS b
    FROM unexplained WHERE isfinite(w)
),
fit AS (
    SELECT regr_intercept(y - b * v, u) AS c, regr_slope(y - b * v, u) AS a, max(b) AS b
    FROM training, income
)
SELECT location_id, sales, sales > 0 AS in_training, exp(c + a * u + b * v) AS expected_sales,
       sales / expected_sales AS attainment, a AS population_coef, b AS income_coef
FROM points, fit
