WITH prices AS (
    SELECT product_id, unit_cost_fcfa AS price, uploaded_at, file_id, line_no FROM product_lines
    WHERE length(product_id) <= 10 AND length(product_name) <= 100
      AND coalesce(length(category), 0) <= 50 AND 'unit_cost_fcfa' IN header
      AND coalesce(criticality, 'Vital') IN ('Vital', 'Essentiel', 'Non-essentiel')
    UNION ALL SELECT product_id, unit_cost_fcfa, '-infinity'::TIMESTAMPTZ, 0, 0 FROM products
), priced AS (
    SELECT product_id, district_id, month, report_id, consumption,
           last(price ORDER BY uploaded_at, file_id, line_no)
               FILTER (uploaded_at <= reported_at) AS unit_cost_then,
           last(price ORDER BY uploaded_at, file_id, line_no) AS unit_cost_now
    FROM winners LEFT JOIN prices USING (product_id) GROUP BY ALL
)
SELECT *, consumption * unit_cost_then AS value_then_fcfa,
       consumption * unit_cost_now AS value_now_fcfa
FROM priced
