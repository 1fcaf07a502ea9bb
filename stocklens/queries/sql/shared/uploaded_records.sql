SELECT file_id, line_no, product_id, district_id, month, numbers[1] AS consumption,
       numbers[2] AS stock_beginning, numbers[3] AS orders_received, numbers[4] AS stock_end,
       (flag_text IN ('1', 'true'))::INT AS stockout, try_cast(rain_text AS DOUBLE) AS rainfall_mm
FROM record_lines WHERE reason IS NULL
