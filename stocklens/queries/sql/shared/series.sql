SELECT product_id, product_name, month, coalesce(sum(consumption), 0)::BIGINT AS units,
       row_number() OVER (PARTITION BY product_id ORDER BY month) AS point_no,
       count(*) OVER (PARTITION BY product_id) AS n_points
FROM enriched
WHERE month IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
  AND criticality IS NOT NULL
GROUP BY product_id, product_name, month
