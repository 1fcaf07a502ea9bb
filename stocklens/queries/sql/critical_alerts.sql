SELECT row_number() OVER (ORDER BY risk_score DESC, product_id, district_id, current_stock,
                          recommended_order, days_of_stock)::INT AS rank_no,
       * EXCLUDE (criticality, risk_level)
FROM alert_rows WHERE risk_score > 60 AND criticality = 'Vital' ORDER BY rank_no LIMIT 10
