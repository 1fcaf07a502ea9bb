SELECT *, violations = 0 AS passed FROM (
    SELECT 'negative_consumption' AS check_name, count(*) AS violations
    FROM enriched WHERE consumption < 0
    UNION ALL
    SELECT 'missing_cells', 19 * count(*) - count(product_id) - count(district_id) - count(month)
        - count(consumption) - count(stock_beginning) - count(orders_received) - count(stock_end)
        - count(stockout) - count(rainfall_mm) - count(product_name) - count(category)
        - count(unit_cost_fcfa) - count(lead_time_days) - count(shelf_life_months)
        - count(criticality) - count(name) - count(pop) - count(lat) - count(lon)
    FROM enriched
    UNION ALL
    SELECT 'duplicate_keys', count(*) - count(DISTINCT (product_id, district_id, month))
    FROM enriched
)
