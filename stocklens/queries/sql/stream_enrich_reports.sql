SELECT report_id, reported_at, product_id, district_id, month, product_name, category, criticality,
       name AS district_name, consumption, stock_end, stockout, fill_rate, days_of_stock,
       consumption_value
FROM measured WHERE report_id IS NOT NULL
