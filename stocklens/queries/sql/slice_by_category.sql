SELECT category, coalesce(sum(consumption), 0)::BIGINT AS total,
       coalesce(sum(consumption_value), 0)::BIGINT AS value, avg(stockout) AS stockout_rate,
       value / nullif(sum(value) OVER (), 0) AS value_share
FROM sliced GROUP BY category ORDER BY value DESC, category
