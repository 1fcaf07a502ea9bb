SELECT name AS district_name, category, first_day AS month, count(*) AS n_rows,
       count(DISTINCT product_id) AS n_products,
       coalesce(sum(consumption), 0)::BIGINT AS total_consumption,
       coalesce(sum(consumption_value), 0)::BIGINT AS total_value,
       avg(fill_rate) AS avg_fill_rate, avg(stockout) AS stockout_rate
FROM enriched WHERE first_day IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL
GROUP BY CUBE (name, category, first_day) HAVING count(*) > 0
