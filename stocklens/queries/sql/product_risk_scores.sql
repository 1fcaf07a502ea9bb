SELECT *, CASE WHEN risk_score IS NOT NULL
               THEN rank() OVER (ORDER BY risk_score DESC NULLS LAST) END AS risk_rank
FROM product_risks
