SELECT * FROM alert_rows ORDER BY risk_score DESC
