SELECT count(*) FILTER (risk_score > 60) AS n_high, count(*) FILTER (risk_score <= 60) AS n_medium,
       count(*) FILTER (risk_score > 60 AND criticality = 'Vital') AS n_high_vital
FROM alert_rows
