SELECT category, coalesce(sum(consumption), 0)::BIGINT AS total_consumption,
       coalesce(sum(consumption_value), 0)::BIGINT AS total_value, avg(fill_rate) AS avg_fill_rate,
       avg(stockout) AS stockout_rate, count(DISTINCT product_id) AS n_products
FROM latest WHERE category IS NOT NULL GROUP BY category ORDER BY total_value DESC, category
