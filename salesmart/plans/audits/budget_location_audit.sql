SELECT location_id, count(sheet_row) AS budget_rows, sum(revenue) AS annual_budget,
       first(budget_name ORDER BY sheet_row) AS budget_label, max(location_name) AS city,
       CASE WHEN count(l.location_id) = 0 THEN 'orphan'
            WHEN count(sheet_row) = 0 THEN 'no_budget_row'
            WHEN bool_or(budget_name IS DISTINCT FROM location_name) THEN 'name_differs'
            ELSE 'ok' END AS finding
FROM budget_sheet FULL JOIN location_sheet l USING (location_id)
WHERE location_id IS NOT NULL
GROUP BY 1
