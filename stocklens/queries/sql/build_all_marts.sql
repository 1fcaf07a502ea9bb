SELECT * FROM cleaned_sizes
UNION ALL SELECT 'global_kpis', count(DISTINCT month), 10 FROM latest
UNION ALL SELECT 'category_kpis', count(DISTINCT category), 6 FROM latest
UNION ALL SELECT 'alerts', count(*), 10 FROM alert_rows
UNION ALL SELECT 'forecast_results', count(*) FILTER (n >= 24), 6 FROM (
    SELECT count(*) AS n FROM series
    GROUP BY product_id ORDER BY sum(units) DESC, product_id LIMIT 20)
