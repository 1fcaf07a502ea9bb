WITH totals AS (
    SELECT product_id, first_day AS month, sum(consumption)::BIGINT AS units FROM enriched
    WHERE product_listed AND consumption IS NOT NULL AND first_day IS NOT NULL GROUP BY ALL
)
SELECT t.product_id, t.month, t.units AS total_consumption, m.units AS previous_month_total,
       y.units AS previous_year_total, t.units / nullif(m.units, 0) - 1 AS mom_growth,
       t.units / nullif(y.units, 0) - 1 AS yoy_growth
FROM totals t
LEFT JOIN totals m ON m.product_id = t.product_id AND m.month = t.month - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.product_id = t.product_id AND y.month = t.month - INTERVAL 12 MONTH
