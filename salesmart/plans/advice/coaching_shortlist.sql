WITH people AS (
    SELECT state_code, salesperson_id, salesperson_name,
           sum(line_sales) FILTER (year = 2021) AS sales_2021,
           sum(line_sales) FILTER (year = 2022) AS sales_2022,
           (sales_2022 * 10000) / nullif(sales_2021 * 10000, 0) - 1 AS growth
    FROM facts GROUP BY state_code, salesperson_id, salesperson_name
)
SELECT state_code, role,
       row_number() OVER (PARTITION BY state_code, role ORDER BY direction * growth, salesperson_id)
           AS position,
       salesperson_id, salesperson_name, sales_2021, sales_2022, growth
FROM people, (VALUES ('improver', -1, 3), ('decliner', 1, 4)) AS roles (role, direction, places)
WHERE growth IS NOT NULL
QUALIFY position <= places
