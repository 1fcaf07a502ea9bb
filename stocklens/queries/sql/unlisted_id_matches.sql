WITH listed AS (
    SELECT 'product_id' AS id_column, product_id AS id FROM products
    UNION ALL SELECT 'district_id', district_id FROM districts
), unlisted AS (
    SELECT id_column, id AS unlisted_id, count(*) AS n_rows,
           coalesce(sum(consumption), 0)::BIGINT AS total_consumption
    FROM (SELECT unnest(['product_id', 'district_id']) AS id_column,
                 unnest([product_id, district_id]) AS id, consumption FROM consumption_monthly)
    ANTI JOIN listed USING (id_column, id) WHERE id IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT if(count(*) = 1, min(id), NULL) FROM listed l
           WHERE l.id_column = u.id_column AND upper(trim(id)) = upper(trim(unlisted_id)))
          AS probably_means
FROM unlisted u
