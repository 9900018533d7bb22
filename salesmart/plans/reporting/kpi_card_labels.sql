WITH counted AS (SELECT * FROM lenient_orders WHERE year >= 2021),
cards AS (
    SELECT state_code, year, sum(line_sales) AS sales, sum(gross_profit) AS profit
    FROM counted GROUP BY GROUPING SETS ((state_code, year), (state_code))
),
compared AS (
    SELECT *, (
        SELECT nullif(sum(line_sales), 0) FROM counted o
        WHERE o.state_code IS NOT DISTINCT FROM cards.state_code
          AND (cards.year IS NULL OR o.year = cards.year - 1)
          AND order_date <= (SELECT max(order_date) - INTERVAL 1 YEAR FROM counted)
    ) AS prior
    FROM cards
),
rated AS (
    SELECT *, (sales - prior) / prior AS growth,
           (profit * 10000) / nullif(sales * 10000, 0) AS margin
    FROM compared
)
SELECT state_code, year, 'Sales trend | ' || coalesce(year::VARCHAR, 'All years') AS title,
       CASE WHEN growth < 0 THEN '#E4572E' WHEN growth >= 0 THEN '#1D9A8A' END AS growth_colour,
       CASE WHEN margin < 0.25 THEN '#E4572E' WHEN margin < 0.4 THEN '#F2A541'
            WHEN margin >= 0.4 THEN '#1D9A8A' END AS margin_colour,
       if(growth < 0, '▼ ', '▲ ') || format('{:.1f}%', round(round(abs(growth) * 1000, 8)) / 10)
           AS arrow
FROM rated
