SELECT product_id, district_id, month, risk_score, risk_level, recommended_order FROM enriched
