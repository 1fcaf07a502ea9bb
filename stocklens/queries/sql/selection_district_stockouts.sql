SELECT selection_id, name AS district_name, avg(stockout) AS stockout_rate
FROM selected GROUP BY ALL ORDER BY selection_id, stockout_rate, name
