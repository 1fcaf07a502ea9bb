SELECT * FROM (
    SELECT 'district' AS option_name, name AS option_value,
           name IN (SELECT name FROM default_names) AS is_default FROM enriched
    UNION SELECT 'category', category, true FROM enriched
    UNION SELECT 'first_month', min(month)::VARCHAR, true FROM enriched
    UNION SELECT 'last_month', max(month)::VARCHAR, true FROM enriched
) WHERE option_value IS NOT NULL
