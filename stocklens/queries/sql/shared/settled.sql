SELECT * FROM (
    SELECT DISTINCT * REPLACE (date_trunc('month', month)::DATE AS month) FROM records
    WHERE product_id IS NOT NULL AND district_id IS NOT NULL AND month IS NOT NULL
) QUALIFY count(*) OVER (PARTITION BY product_id, district_id, month) = 1
