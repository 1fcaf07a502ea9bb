SELECT year(month)::INT AS year, category, sum(consumption)::BIGINT AS consumption
FROM enriched WHERE month IS NOT NULL GROUP BY ALL ORDER BY year, category NULLS FIRST
