WITH uploaded AS (
    SELECT * EXCLUDE (file_id, line_no) FROM uploaded_records
    WHERE product_id || district_id || month IS NOT NULL
), unstored AS (
    SELECT * FROM uploaded EXCEPT SELECT * FROM records
), compared AS (
    SELECT district_id, month,
        EXISTS (FROM records r WHERE (r.product_id, r.district_id, r.month)
                IS NOT DISTINCT FROM (k.product_id, k.district_id, k.month)) AS is_stored,
        EXISTS (FROM unstored r WHERE (r.product_id, r.district_id, r.month)
                IS NOT DISTINCT FROM (k.product_id, k.district_id, k.month)) AS differs
    FROM (SELECT DISTINCT product_id, district_id, month FROM uploaded) k
)
SELECT district_id, month, count(*) AS n_keys, count(*) FILTER (NOT differs) AS n_agreeing,
       count(*) FILTER (differs AND is_stored) AS n_differing,
       count(*) FILTER (NOT is_stored) AS n_new
FROM compared GROUP BY ALL
