SELECT month, count(DISTINCT product_id) AS n_products, count(DISTINCT district_id) AS n_districts,
       sum(consumption)::BIGINT AS total_consumption,
       sum(consumption_value)::BIGINT AS total_value_fcfa,
       round(avg(coalesce(fill_rate, 1)), 3) AS avg_fill_rate,
       round(avg(stockout * 1000)) / 1000 AS stockout_rate,
       count(*) FILTER (stockout = 1 AND criticality = 'Vital') AS critical_stockouts
FROM latest WHERE product_listed GROUP BY month
