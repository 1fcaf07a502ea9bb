WITH of_products AS (
    SELECT count(*) - count(DISTINCT product_id) AS primary_key,
           count(*) - count(product_name) AS product_name_not_null,
           count(*) FILTER (criticality NOT IN ('Vital', 'Essentiel', 'Non-essentiel'))
               AS criticality_allowed,
           count(*) FILTER (length(product_id) > 10) AS product_id_width,
           count(*) FILTER (length(product_name) > 100) AS product_name_width,
           count(*) FILTER (length(category) > 50) AS category_width,
           count(*) FILTER (length(criticality) > 20) AS criticality_width
    FROM products
), of_districts AS (
    SELECT count(*) - count(DISTINCT district_id) AS primary_key,
           count(*) - count(name) AS name_not_null,
           count(*) FILTER (length(district_id) > 10) AS district_id_width,
           count(*) FILTER (length(name) > 50) AS name_width
    FROM districts
), of_records AS (
    SELECT count(*) - count(DISTINCT (product_id, district_id, month))
               FILTER (product_id || district_id || month IS NOT NULL) AS primary_key,
           count(*) - count(month) AS month_not_null,
           count(*) FILTER (length(product_id) > 10) AS product_id_width,
           count(*) FILTER (length(district_id) > 10) AS district_id_width,
           count(product_id) FILTER (NOT product_listed) AS product_id_foreign_key,
           count(district_id) FILTER (NOT district_listed) AS district_id_foreign_key
    FROM enriched
)
SELECT table_name, name AS check_name, value AS violations, value = 0 AS passed FROM (
    SELECT 'products' AS table_name, * FROM (UNPIVOT of_products ON COLUMNS(*))
    UNION ALL SELECT 'districts', * FROM (UNPIVOT of_districts ON COLUMNS(*))
    UNION ALL SELECT 'consumption_monthly', * FROM (UNPIVOT of_records ON COLUMNS(*))
)
