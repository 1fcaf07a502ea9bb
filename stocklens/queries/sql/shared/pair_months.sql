SELECT product_id, district_id, first_day AS month, max(risk_score) AS score,
       max(stockout) AS flag, bool_or(stockout = 1) AS is_out, bool_or(stockout = 0) AS has_stock,
       max(consumption - stock_beginning - orders_received) FILTER (stockout = 1) AS unmet
FROM enriched WHERE product_id || district_id IS NOT NULL AND first_day IS NOT NULL GROUP BY ALL
