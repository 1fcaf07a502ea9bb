SELECT file_id, line_no,
    fields[list_position(header, 'product_id')] AS product_id,
    fields[list_position(header, 'product_name')] AS product_name,
    fields[list_position(header, 'category')] AS category,
    numbers[1] AS unit_cost_fcfa, numbers[2] AS lead_time_days, numbers[3] AS shelf_life_months,
    fields[list_position(header, 'criticality')] AS criticality,
    uploaded_at, header
FROM (
    SELECT *,
        [fields[list_position(header, name)]
         FOR name IN ['unit_cost_fcfa', 'lead_time_days', 'shelf_life_months']] AS texts,
        [try_cast(regexp_extract(t, '^(-?\d+)(\.0)?$', 1) AS BIGINT) FOR t IN texts] AS numbers
    FROM upload_lines WHERE kind = 'products' AND in_shape
) WHERE list_count(texts) = list_count(numbers)
