WITH monthly AS (
    SELECT first_day AS month, coalesce(sum(consumption), 0)::BIGINT AS total_consumption,
           coalesce(sum(consumption_value), 0)::BIGINT AS total_value_fcfa,
           avg(fill_rate) AS fill_rate, avg(stockout) AS stockout_rate,
           count(DISTINCT product_id) FILTER (stockout = 1) AS products_in_stockout,
           count(DISTINCT district_id) FILTER (stockout = 1) AS districts_affected,
           count(*) FILTER (stockout = 1 AND criticality = 'Vital') AS critical_stockouts
    FROM enriched WHERE first_day IS NOT NULL GROUP BY first_day
)
SELECT m.*, m.total_consumption / nullif(b.total_consumption, 0) - 1 AS consumption_mom_change,
       m.stockout_rate - b.stockout_rate AS stockout_mom_change
FROM monthly m LEFT JOIN monthly b ON b.month = m.month - INTERVAL 1 MONTH
