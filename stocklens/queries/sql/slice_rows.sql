SELECT product_id, product_name, category, district_id, name AS district_name, month, consumption,
       stock_end, stockout, consumption_value
FROM sliced
