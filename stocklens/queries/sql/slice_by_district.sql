SELECT name AS district_name, avg(stockout) AS stockout_rate
FROM sliced GROUP BY name ORDER BY stockout_rate, name
