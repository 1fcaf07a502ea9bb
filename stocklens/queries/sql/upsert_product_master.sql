WITH changes AS (
    SELECT * FROM product_lines
    WHERE length(product_id) <= 10 AND length(product_name) <= 100
      AND coalesce(length(category), 0) <= 50
      AND coalesce(criticality, 'Vital') IN ('Vital', 'Essentiel', 'Non-essentiel')
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
), changed AS (
    SELECT product_id,
        if('product_name' IN header, c.product_name, p.product_name) AS product_name,
        if('category' IN header, c.category, p.category) AS category,
        if('unit_cost_fcfa' IN header, c.unit_cost_fcfa, p.unit_cost_fcfa) AS unit_cost_fcfa,
        if('lead_time_days' IN header, c.lead_time_days, p.lead_time_days) AS lead_time_days,
        if('shelf_life_months' IN header, c.shelf_life_months, p.shelf_life_months)
            AS shelf_life_months,
        if('criticality' IN header, c.criticality, p.criticality) AS criticality
    FROM products p FULL JOIN changes c USING (product_id)
)
SELECT c.*, CASE WHEN p.product_id IS NULL THEN 'inserted'
                 WHEN c IS DISTINCT FROM p THEN 'updated' ELSE 'unchanged' END AS status
FROM changed c LEFT JOIN products p ON p.product_id = c.product_id
