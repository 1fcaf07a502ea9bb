SELECT product_id, product_name, district_id, name AS district_name, criticality,
       stock_end AS current_stock, days_of_stock, risk_score, risk_level, recommended_order
FROM latest WHERE risk_score > 30
