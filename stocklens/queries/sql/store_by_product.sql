SELECT product_id, product_name, count(*) AS n_rows, count(DISTINCT district_id) AS n_districts,
       min(month) AS first_month, max(month) AS last_month,
       coalesce(sum(consumption), 0)::BIGINT AS total_consumption,
       coalesce(sum(consumption * unit_cost_fcfa), 0)::BIGINT AS total_value,
       avg(stockout) AS stockout_rate
FROM consumption_monthly JOIN products USING (product_id)
GROUP BY ALL
