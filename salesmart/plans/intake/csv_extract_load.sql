WITH pieces AS (
    SELECT DISTINCT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS written
    FROM extract_lines
),
-- A line is well formed if its fields, joined again, give the line back.
lines AS (
    SELECT file_name, line_no,
           CASE WHEN len(written) = 8 AND array_to_string(written, ',') = line_text
                THEN [nullif(if(w LIKE '"%', replace(w[2:-2], '""', '"'), w), '') FOR w IN written]
           END AS fields
    FROM pieces
),
headers AS (
    SELECT file_name, fields AS names FROM lines
    WHERE line_no = 1 AND list_has_all(fields, ['Order ID', 'Product ID', 'Location ID',
        'Sales Person ID', 'Customer ID', 'Order Date', 'Quantity', 'Price'])
),
records AS (
    SELECT file_name, line_no, names, fields,
           fields[list_position(names, 'Order ID')] AS order_id,
           fields[list_position(names, 'Order Date')] AS day,
           fields[list_position(names, 'Quantity')] AS units,
           fields[list_position(names, 'Price')] AS price
    FROM lines LEFT JOIN headers USING (file_name) WHERE line_no > 1
),
judged AS (
    SELECT *,
           CASE WHEN names IS NULL THEN 'bad_header'
                WHEN fields IS NULL THEN 'bad_shape'
                WHEN day NOT SIMILAR TO '\d{4}-\d\d-\d\d'
                  OR day IS DISTINCT FROM try_cast(day AS DATE)::VARCHAR
                  OR units NOT SIMILAR TO '-?\d+'
                  OR (units IS NOT NULL AND try_cast(units AS BIGINT) IS NULL)
                  OR price NOT SIMILAR TO '-?\d{1,15}(\.\d{1,4})?' THEN 'bad_value'
                WHEN list_count(fields) < 8 THEN 'incomplete' END AS fault
    FROM records
)
SELECT file_name, line_no,
       coalesce(fault, if(
           row_number() OVER (PARTITION BY order_id, fault ORDER BY file_name, line_no) = 1,
           'loaded', 'duplicate')) AS status,
       order_id, fields[list_position(names, 'Product ID')] AS product_id,
       fields[list_position(names, 'Location ID')] AS location_id,
       fields[list_position(names, 'Sales Person ID')] AS salesperson_id,
       fields[list_position(names, 'Customer ID')] AS customer_id,
       day::DATE AS order_date, units::BIGINT AS quantity, price::DECIMAL(19, 4) AS unit_price
FROM judged WHERE fault IS NULL OR fault = 'incomplete'
UNION ALL BY NAME
SELECT file_name, line_no, fault AS status FROM judged WHERE fault LIKE 'bad%'
