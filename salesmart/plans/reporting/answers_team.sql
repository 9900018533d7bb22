WITH people AS (SELECT * FROM members WHERE dimension = 'salesperson'),
lists (item, places, score, value, member_id, label) AS (
    SELECT 'top_sales', 1, sales::DOUBLE, sales::DOUBLE, member_id, member_name FROM people
    UNION ALL SELECT 'top_profit', 3, profit, profit, member_id, member_name FROM people
    UNION ALL SELECT 'most_orders', 3, orders, orders, member_id, member_name FROM people
    UNION ALL SELECT 'improvers', 3, growth, growth, member_id, member_name FROM people
    UNION ALL SELECT 'decliners', 4, -growth, growth, member_id, member_name FROM people
)
SELECT item, row_number() OVER (PARTITION BY item ORDER BY score DESC, member_id) AS position,
       member_id, label, value
FROM lists WHERE value IS NOT NULL QUALIFY position <= places
