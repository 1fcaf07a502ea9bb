SELECT * FROM enriched WHERE month = (SELECT max(month) FROM consumption_monthly)
