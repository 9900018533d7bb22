SELECT location_id, year(month_end) AS year, month_number, days_covered,
       revenue * allocation * days_covered / dayofmonth(month_end) AS budget
FROM annual_budgets,
     (SELECT last_day(day) AS month_end, count(*) AS days_covered FROM clean_calendar GROUP BY 1)
JOIN allocations ON month_number = month(month_end)
