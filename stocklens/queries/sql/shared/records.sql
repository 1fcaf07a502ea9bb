SELECT * REPLACE (CASE WHEN NOT isnan(rainfall_mm) THEN rainfall_mm END AS rainfall_mm)
FROM consumption_monthly
