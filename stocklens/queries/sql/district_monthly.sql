SELECT district_id, name, pop, lat, lon, month,
       coalesce(sum(consumption), 0)::BIGINT AS total_consumption,
       coalesce(sum(consumption_value), 0)::BIGINT AS total_value, avg(fill_rate) AS avg_fill_rate,
       coalesce(sum(stockout), 0)::BIGINT AS stockout_count, avg(stockout) AS stockout_rate,
       count(DISTINCT product_id) AS n_products
FROM enriched WHERE month IS NOT NULL AND name IS NOT NULL AND pop + lat + lon IS NOT NULL
GROUP BY ALL
