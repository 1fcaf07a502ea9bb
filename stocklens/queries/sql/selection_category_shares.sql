SELECT selection_id, category, coalesce(sum(consumption), 0)::BIGINT AS total,
       coalesce(sum(consumption_value), 0)::BIGINT AS value, avg(stockout) AS stockout_rate,
       value / nullif(sum(value) OVER (PARTITION BY selection_id), 0) AS value_share
FROM selected GROUP BY selection_id, category ORDER BY selection_id, value DESC, category
