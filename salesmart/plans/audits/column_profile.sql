WITH counts AS (
    SELECT 'order_rows' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM order_rows
    ) ON COLUMNS(*))
    UNION ALL SELECT 'product_sheet', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM product_sheet
    ) ON COLUMNS(*))
    UNION ALL SELECT 'location_sheet', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM location_sheet
    ) ON COLUMNS(*))
    UNION ALL SELECT 'customer_sheet', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM customer_sheet
    ) ON COLUMNS(*))
    UNION ALL SELECT 'salesperson_sheet', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM salesperson_sheet
    ) ON COLUMNS(*))
    UNION ALL SELECT 'budget_sheet', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM budget_sheet
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       value[3] AS distinct_count, value[3] = 0 AS is_empty, value[3] = 1 AS is_constant
FROM counts
