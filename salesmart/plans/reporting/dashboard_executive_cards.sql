WITH totals AS (
    SELECT coalesce(sum(line_sales), 0) AS sales, coalesce(sum(gross_profit), 0) AS profit,
           count(*) AS orders, coalesce(sum(quantity), 0) AS quantity,
           coalesce(sum(line_sales) FILTER (year IN (2021, 2022)), 0) AS actual,
           2 * (SELECT sum(revenue) FROM annual_budgets)
             * (SELECT sum(allocation) FROM allocations) AS budget,
           coalesce(sum(line_sales) FILTER (in_window AND year = 2023), 0) AS this_year,
           sum(line_sales) FILTER (in_window AND year = 2022) AS last_year
    FROM (
        SELECT *, strftime(order_date, '%m%d') <= strftime(max(order_date) OVER (), '%m%d')
                      AS in_window
        FROM facts
    )
),
-- `steps` is the number of displayed last digits in one unit of the value.
cards (card, value, steps) AS (
    SELECT 'sales', sales::DOUBLE, 0.0001 FROM totals
    UNION ALL SELECT 'profit', profit, 0.0001 FROM totals
    UNION ALL SELECT 'margin', profit / nullif(sales, 0), 1000 FROM totals
    UNION ALL SELECT 'orders', orders, 1 FROM totals
    UNION ALL SELECT 'quantity', quantity, 1 FROM totals
    UNION ALL SELECT 'avg_order_value', sales / nullif(orders, 0), 1 FROM totals
    UNION ALL SELECT 'budget_achievement', actual / nullif(budget, 0), 100 FROM totals
    UNION ALL SELECT 'ytd_growth', this_year / nullif(last_year, 0) - 1, 1000 FROM totals
)
SELECT card, value,
       CASE WHEN card IN ('sales', 'profit') THEN format('${:.2f}M', digits / 100)
            WHEN card = 'margin' THEN format('{:.1f}%', digits / 10)
            WHEN card = 'avg_order_value' THEN format('${:,}', digits)
            WHEN card = 'budget_achievement' THEN digits || '%'
            WHEN card = 'ytd_growth'
                THEN if(value < 0, '-', '+') || format('{:.1f}%', abs(digits) / 10)
            ELSE format('{:,}', digits) END AS display
FROM (SELECT *, round_even(round(value * steps, 9), 0)::BIGINT AS digits FROM cards)
