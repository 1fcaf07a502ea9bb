SELECT name AS district_name, pop AS population, count(*) AS total_records,
       sum(stockout)::BIGINT AS stockout_count, round(avg(stockout * 1000)) / 1000 AS stockout_rate,
       count(*) FILTER (stockout = 1 AND criticality = 'Vital') AS vital_stockouts,
       sum(consumption_value)::BIGINT AS total_value_fcfa
FROM latest WHERE product_listed AND district_listed
GROUP BY name, pop ORDER BY stockout_rate DESC, name NULLS FIRST, pop NULLS FIRST
