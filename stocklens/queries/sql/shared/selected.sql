SELECT s.selection_id, e.*
FROM (SELECT *, unnest(list_distinct(district_names)) AS name FROM dashboard_selections) s
JOIN enriched e ON e.name = s.name
WHERE list_contains(s.categories, e.category)
  AND e.month BETWEEN s.start_date AND coalesce(s.end_date, s.start_date)
