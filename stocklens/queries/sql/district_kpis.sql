SELECT district_id, name, month, sum(consumption)::BIGINT AS total_consumption,
       sum(consumption_value)::BIGINT AS total_value, avg(fill_rate) AS avg_fill_rate,
       avg(stockout) AS stockout_rate, count(*) FILTER (stockout > 0) AS n_products_stockout
FROM enriched GROUP BY ALL ORDER BY district_id NULLS FIRST, month NULLS FIRST
