SELECT member_id AS salesperson_id, member_name AS salesperson_name, sales, profit, orders,
       margin, share, sales_rank, place <= 15 AS in_top15, sales_2021, sales_2022, growth
FROM members WHERE dimension = 'salesperson'
