SELECT 'enriched' AS mart, count(*) AS n_rows, 25 AS n_columns FROM enriched
UNION ALL
SELECT 'district_monthly', count(DISTINCT (district_id, month)), 12 FROM enriched
WHERE month IS NOT NULL AND name IS NOT NULL AND pop + lat + lon IS NOT NULL
UNION ALL
SELECT 'product_monthly', count(*), 10 FROM series
