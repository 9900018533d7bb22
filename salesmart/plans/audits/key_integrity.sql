WITH used (dimension, id, line_sales) AS (
    SELECT 'product', product_id, line_sales FROM lenient_orders
    UNION ALL SELECT 'location', location_id, line_sales FROM lenient_orders
    UNION ALL SELECT 'salesperson', salesperson_id, line_sales FROM lenient_orders
    UNION ALL SELECT 'customer', customer_id, line_sales FROM lenient_orders
),
listed (dimension, id) AS (
    SELECT 'product', product_id FROM product_sheet
    UNION ALL SELECT 'location', location_id FROM location_sheet
    UNION ALL SELECT 'salesperson', salesperson_id FROM salesperson_sheet
    UNION ALL SELECT 'customer', customer_id FROM customer_sheet
),
orphans AS (SELECT * FROM used ANTI JOIN listed USING (dimension, id) WHERE id IS NOT NULL),
idle AS (SELECT * FROM listed ANTI JOIN used USING (dimension, id))
SELECT name AS dimension,
       (SELECT count(*) FROM used WHERE dimension = name AND id IS NULL) AS null_orders,
       (SELECT count(*) FROM orphans WHERE dimension = name) AS orphan_orders,
       (SELECT count(DISTINCT id) FROM orphans WHERE dimension = name) AS orphan_ids,
       coalesce((SELECT sum(line_sales) FROM orphans WHERE dimension = name), 0) AS orphan_sales,
       (SELECT count(*) FROM listed WHERE dimension = name) AS members,
       (SELECT count(*) FROM idle WHERE dimension = name) AS idle_members
FROM (VALUES ('product'), ('location'), ('salesperson'), ('customer')) AS dimensions (name)
