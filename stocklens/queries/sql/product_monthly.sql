SELECT product_id, product_name, category, criticality, month,
       coalesce(sum(consumption), 0)::BIGINT AS total_consumption,
       coalesce(sum(consumption_value), 0)::BIGINT AS total_value, avg(fill_rate) AS avg_fill_rate,
       avg(stockout) AS stockout_rate, coalesce(sum(stockout), 0)::BIGINT AS n_districts_stockout
FROM enriched WHERE month IS NOT NULL AND product_name || category || criticality IS NOT NULL
GROUP BY ALL
