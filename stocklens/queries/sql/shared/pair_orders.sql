SELECT product_id, product_name, category, criticality, unit_cost_fcfa, district_id, district_listed,
       max(recommended_order) AS units
FROM latest WHERE recommended_order > 0 AND product_listed AND district_id IS NOT NULL
GROUP BY ALL
