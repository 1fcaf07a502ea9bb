SELECT district_id, month, coalesce(sum(consumption), 0)::BIGINT AS total_consumption,
       coalesce(sum(consumption_value), 0)::BIGINT AS total_value, avg(fill_rate) AS avg_fill_rate,
       coalesce(sum(stockout), 0)::BIGINT AS stockout_count, avg(stockout) AS stockout_rate,
       count(*) AS n_products
FROM winners WHERE district_listed GROUP BY ALL
