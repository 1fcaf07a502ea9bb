SELECT 'products' AS missing_from, * FROM records
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'districts', * FROM records
WHERE district_id IS NOT NULL AND district_id NOT IN (SELECT district_id FROM districts)
