WITH labelled AS (
    SELECT *, unnest(['month', 'district', 'category']) AS panel,
           unnest([month::VARCHAR, name, category]) AS label
    FROM enriched WHERE month IS NOT NULL AND name IN (SELECT name FROM default_names)
)
SELECT panel, label, coalesce(sum(consumption), 0)::BIGINT AS total_consumption,
       coalesce(sum(consumption_value), 0)::BIGINT AS total_value, avg(stockout) AS stockout_rate,
       total_value / nullif(sum(total_value) OVER (PARTITION BY panel), 0) AS value_share
FROM labelled WHERE label IS NOT NULL GROUP BY panel, label
