SELECT * REPLACE (stockout <> 0 AS stockout) FROM (SELECT DISTINCT * FROM records)
WHERE month IS NOT NULL
  AND product_id IN (
      SELECT product_id FROM products
      WHERE length(product_id) <= 10 AND length(product_name) <= 100
        AND coalesce(length(category), 0) <= 50
        AND coalesce(criticality, 'Vital') IN ('Vital', 'Essentiel', 'Non-essentiel'))
  AND district_id IN (
      SELECT district_id FROM districts WHERE length(district_id) <= 10 AND length(name) <= 50)
QUALIFY count(*) OVER (PARTITION BY product_id, district_id, month) = 1
