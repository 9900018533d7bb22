SELECT member_id AS customer_id, member_name || ' (' || member_id || ')' AS customer_label,
       sales, profit, quantity, orders, margin, share, sales_rank, place <= 10 AS in_top10,
       sum(share) FILTER (place <= 10) OVER () AS top10_share
FROM members WHERE dimension = 'customer'
