-- Stored records and reports alike, with attributes, measures and risk. Records have no report_id.
SELECT
    r.*,
    p.* EXCLUDE (product_id),
    d.name, d.pop,
    CASE WHEN NOT isnan(d.lat) THEN d.lat END AS lat,
    CASE WHEN NOT isnan(d.lon) THEN d.lon END AS lon,
    p.product_id IS NOT NULL AS product_listed,
    d.district_id IS NOT NULL AS district_listed,
    date_trunc('month', r.month)::DATE AS first_day,
    consumption * unit_cost_fcfa AS consumption_value,
    CASE WHEN consumption IS NULL OR consumption <= 0 THEN 1::DOUBLE
         WHEN stock_beginning + orders_received IS NOT NULL
         THEN least(1, (stock_beginning + orders_received)::DOUBLE / consumption) END AS fill_rate,
    CASE WHEN consumption > 0 THEN stock_end / (consumption::DOUBLE / 30) END AS cover,
    round_even(cover * 10, 0) / 10 AS days_of_stock,
    (1 - fill_rate) * 40 + stockout * 30 + greatest(0, 15 - days_of_stock) * 2 AS points,
    CASE WHEN points IS NOT NULL
         THEN least(100, greatest(0, round_even(points, 0)))::INT END AS risk_score,
    CASE WHEN risk_score > 60 THEN 'High' WHEN risk_score > 30 THEN 'Medium'
         WHEN risk_score >= 0 THEN 'Low' END AS risk_level,
    CASE WHEN risk_score <= 50 THEN 0
         WHEN risk_score > 50 AND consumption + stock_end IS NOT NULL
         THEN greatest(0, 2 * consumption - stock_end) END AS recommended_order
FROM (SELECT * FROM records UNION ALL BY NAME SELECT * FROM reports) r
LEFT JOIN products p ON p.product_id = r.product_id
LEFT JOIN districts d ON d.district_id = r.district_id
