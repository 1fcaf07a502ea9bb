SELECT file_id, line_no, line,
    fields[list_position(header, 'product_id')] AS product_id,
    fields[list_position(header, 'district_id')] AS district_id,
    fields[list_position(header, 'month')] AS day_text,
    [if(name IN header, fields[list_position(header, name)], '0')
     FOR name IN ['consumption', 'stock_beginning', 'orders_received', 'stock_end']] AS texts,
    if('stockout' IN header, lower(fields[list_position(header, 'stockout')]), '0') AS flag_text,
    fields[list_position(header, 'rainfall_mm')] AS rain_text,
    try_cast(regexp_extract(day_text, '^(\d{4}-\d\d-\d\d)( 00:00:00)?$', 1) AS DATE) AS month,
    [try_cast(regexp_extract(t, '^(-?\d+)(\.0)?$', 1) AS BIGINT) FOR t IN texts] AS numbers,
    CASE WHEN NOT in_shape THEN 'shape'
         WHEN day_text IS NOT NULL AND month IS NULL THEN 'month'
         WHEN texts[1] IS NOT NULL AND numbers[1] IS NULL THEN 'consumption'
         WHEN texts[2] IS NOT NULL AND numbers[2] IS NULL THEN 'stock_beginning'
         WHEN texts[3] IS NOT NULL AND numbers[3] IS NULL THEN 'orders_received'
         WHEN texts[4] IS NOT NULL AND numbers[4] IS NULL THEN 'stock_end'
         WHEN flag_text NOT IN ('0', '1', 'false', 'true') THEN 'stockout'
         WHEN NOT regexp_full_match(rain_text, '-?\d+(\.\d+)?') THEN 'rainfall_mm' END AS reason
FROM upload_lines WHERE kind = 'records'
