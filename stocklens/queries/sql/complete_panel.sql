WITH pairs AS (
    SELECT product_id, unnest((SELECT list(district_id) FROM districts)) AS district_id FROM products
), cells AS (
    SELECT *, unnest((SELECT list(month) FROM calendar)) AS first_day FROM pairs
)
SELECT product_id, district_id, first_day AS month,
       coalesce(sum(consumption), 0)::BIGINT AS consumption, count(e.month) > 0 AS reported
FROM cells LEFT JOIN enriched e USING (product_id, district_id, first_day) GROUP BY ALL
