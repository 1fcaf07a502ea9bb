SELECT * FROM alert_rows WHERE risk_level = 'Medium' ORDER BY risk_score DESC
