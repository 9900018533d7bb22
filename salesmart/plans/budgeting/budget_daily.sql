SELECT location_id, day AS budget_date,
       revenue * allocation / dayofmonth(last_day(day)) AS daily_budget
FROM annual_budgets, lenient_calendar LEFT JOIN allocations ON month_number = month(day)
