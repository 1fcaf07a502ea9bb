WITH runs AS (
    SELECT product_id, district_id, min(month) AS start_month, max(month) AS end_month,
           count(*)::INT AS n_months, sum(greatest(unmet, 0))::BIGINT AS unmet_units
    FROM (SELECT *, month - to_months(row_number() OVER (
              PARTITION BY product_id, district_id ORDER BY month)::INT) AS run
          FROM pair_months WHERE is_out)
    GROUP BY product_id, district_id, run
)
SELECT r.*, CASE WHEN end_month = (SELECT last_month FROM span) THEN 'ongoing'
                 WHEN n.has_stock THEN 'restocked' ELSE 'unknown' END AS outcome
FROM runs r LEFT JOIN pair_months n ON n.product_id = r.product_id
 AND n.district_id = r.district_id AND n.month = r.end_month + INTERVAL 1 MONTH
