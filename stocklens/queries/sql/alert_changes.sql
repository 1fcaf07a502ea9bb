WITH shifted AS (
    SELECT product_id, district_id, (month + INTERVAL 1 MONTH)::DATE AS month,
           score AS previous_score
    FROM pair_months
)
SELECT product_id, district_id, month, score AS risk_score, previous_score,
       CASE WHEN score > 30 AND previous_score > 30 THEN 'ongoing' WHEN score > 30 THEN 'new'
            WHEN score IS NULL THEN 'unreported' ELSE 'resolved' END AS status
FROM pair_months FULL JOIN shifted USING (product_id, district_id, month)
WHERE (score > 30 OR previous_score > 30) AND month <= (SELECT last_month FROM span)
