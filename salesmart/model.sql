-- The tables of the model, which the SQL statements of the jobs build on.
WITH order_amounts AS (
    SELECT *, (quantity * price)::DECIMAL(38, 4) AS line_sales FROM order_rows
),
usable_rows AS (
    SELECT * FROM order_amounts
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
      AND quantity IS NOT NULL AND price IS NOT NULL
),
complete_rows AS (
    SELECT * FROM usable_rows
    WHERE product_id IS NOT NULL AND location_id IS NOT NULL
      AND sales_person_id IS NOT NULL AND customer_id IS NOT NULL
),
looked_up AS (
    SELECT r.*, r.sales_person_id AS salesperson_id,
           year(order_date) AS year, month(order_date) AS month_number,
           date_trunc('month', order_date)::DATE AS month_start,
           product_name, unit_cost, current_price, location_name AS city, county, state_code,
           salesperson_name, customer_name,
           customer_name || ' (' || c.customer_id || ')' AS customer_label,
           (quantity * unit_cost)::DECIMAL(38, 4) AS total_cost,
           line_sales - total_cost AS line_profit,
           line_sales - coalesce(total_cost, 0) AS gross_profit,
           p.product_id AS known_product_id, l.location_id AS known_location_id,
           (p.product_id IS NULL)::BIGINT + (l.location_id IS NULL)::BIGINT
               + (s.salesperson_id IS NULL)::BIGINT + (c.customer_id IS NULL)::BIGINT
               AS unmatched_ids
    FROM usable_rows r
    LEFT JOIN product_sheet p ON p.product_id = r.product_id
    LEFT JOIN location_sheet l ON l.location_id = r.location_id
    LEFT JOIN salesperson_sheet s ON s.salesperson_id = r.sales_person_id
    LEFT JOIN customer_sheet c ON c.customer_id = r.customer_id
),
lenient_orders AS (
    SELECT * FROM looked_up WHERE row_id IN (SELECT min(row_id) FROM usable_rows GROUP BY order_id)
),
clean_orders AS (
    SELECT * FROM looked_up
    WHERE row_id IN (SELECT min(row_id) FROM complete_rows GROUP BY order_id)
),
facts AS (
    SELECT * FROM clean_orders WHERE unmatched_ids = 0
),
member_facts AS (
    SELECT 'product' AS dimension, product_id AS member_id, product_name AS member_name, *
    FROM facts
    UNION ALL SELECT 'location', location_id, city, * FROM facts
    UNION ALL SELECT 'salesperson', salesperson_id, salesperson_name, * FROM facts
    UNION ALL SELECT 'customer', customer_id, customer_name, * FROM facts
),
-- Amounts are scaled to whole numbers before dividing, so that equal fractions tie.
members AS (
    SELECT *,
           (profit * 10000) / nullif(sales * 10000, 0) AS margin,
           ((sales_2022 - sales_2021) * 10000) / nullif(sales_2021 * 10000, 0) AS growth,
           sum(sales) OVER everyone AS all_sales,
           count(*) OVER everyone AS member_count,
           sales / nullif(all_sales, 0) AS share,
           dense_rank() OVER (everyone ORDER BY sales DESC) AS sales_rank,
           row_number() OVER (everyone ORDER BY sales DESC, member_id) AS place,
           (sum(sales) OVER (everyone ORDER BY sales DESC, member_id) * 10000)
               / nullif(all_sales * 10000, 0) AS cum_share
    FROM (
        SELECT dimension, member_id, member_name, sum(line_sales) AS sales,
               coalesce(sum(line_profit), 0) AS profit, sum(total_cost) AS cost,
               sum(quantity)::BIGINT AS quantity, count(*) AS orders,
               sum(line_sales) FILTER (year = 2021) AS sales_2021,
               sum(line_sales) FILTER (year = 2022) AS sales_2022
        FROM member_facts GROUP BY ALL
    )
    WINDOW everyone AS (PARTITION BY dimension)
),
clean_calendar AS (
    SELECT unnest(generate_series(DATE '2021-01-01', max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM clean_orders
),
lenient_calendar AS (
    SELECT unnest(generate_series(DATE '2021-01-01', max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM lenient_orders
),
months_of_year AS (
    SELECT range AS month_number FROM range(1, 13)
),
annual_budgets AS (
    SELECT location_id, sum(revenue) AS revenue
    FROM budget_sheet JOIN location_sheet USING (location_id) GROUP BY ALL
),
allocations AS (
    SELECT month_number, sum(allocation) AS allocation
    FROM budget_sheet WHERE month_number BETWEEN 1 AND 12 GROUP BY ALL
)
