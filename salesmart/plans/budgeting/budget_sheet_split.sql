SELECT if(location_id IN (SELECT location_id FROM location_sheet), 'annual', 'orphan') AS target,
       sheet_row, location_id, budget_name AS budget_label, revenue AS annual_budget
FROM budget_sheet WHERE location_id IS NOT NULL
UNION ALL BY NAME
SELECT 'season' AS target, sheet_row, month_short, month_number, allocation
FROM budget_sheet WHERE month_number IS NOT NULL
