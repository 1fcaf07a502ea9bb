SELECT product_id, district_id, category, count(*) AS n_points,
       CASE WHEN count(DISTINCT rainfall_mm) > 1 AND count(DISTINCT consumption) > 1
            THEN round(corr(consumption, rainfall_mm), 6) END AS correlation,
       CASE WHEN count(DISTINCT rainfall_mm) > 1
            THEN round(regr_slope(consumption, rainfall_mm), 6) END AS units_per_mm
FROM settled JOIN products USING (product_id)
WHERE consumption IS NOT NULL AND isfinite(rainfall_mm) GROUP BY ALL HAVING count(*) >= 12
