SELECT *, count(*) OVER (PARTITION BY product_id, district_id, month) AS n_versions
FROM measured
WHERE report_id IS NOT NULL AND product_id IS NOT NULL AND district_id IS NOT NULL
  AND month IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, district_id, month ORDER BY reported_at DESC, report_id DESC) = 1
