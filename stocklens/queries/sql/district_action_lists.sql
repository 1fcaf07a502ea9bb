SELECT district_id, name AS district_name,
       row_number() OVER (PARTITION BY district_id ORDER BY risk_score DESC, product_id, stock_end,
                          recommended_order, days_of_stock)::INT AS rank_no,
       product_id, product_name, stock_end AS current_stock, days_of_stock, risk_score,
       recommended_order, count(*) OVER (PARTITION BY district_id) AS n_critical
FROM latest WHERE risk_score > 60 AND criticality = 'Vital' AND district_listed
QUALIFY rank_no <= 10
