SELECT product_id, district_id, month, report_id, criticality, risk_score, risk_level,
       recommended_order
FROM winners
QUALIFY month = max(month) OVER (PARTITION BY product_id, district_id) AND risk_score > 30
