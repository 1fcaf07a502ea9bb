SELECT * FROM enriched ANTI JOIN winners USING (product_id, district_id, month)
UNION ALL BY NAME SELECT * FROM winners
