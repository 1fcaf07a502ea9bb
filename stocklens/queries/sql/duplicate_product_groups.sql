WITH keyed AS (
    SELECT product_id, regexp_extract_all(product_name, '[0-9]+') AS doses,
           nullif(regexp_replace(strip_accents(lower(product_name)), '[^\p{L}0-9]', '', 'g'), '')
               AS name_key
    FROM products
), matches AS (
    SELECT a.product_id AS one, b.product_id AS other
    FROM keyed a JOIN keyed b USING (doses)
    WHERE levenshtein(a.name_key, b.name_key) <= 2
), leaders AS (
    WITH RECURSIVE reached AS (
        SELECT product_id, product_id AS one FROM keyed
        UNION
        SELECT product_id, other FROM reached JOIN matches USING (one)
    )
    SELECT product_id, min(one) AS group_id FROM reached GROUP BY ALL
)
SELECT product_id, name_key, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM keyed JOIN leaders USING (product_id)
