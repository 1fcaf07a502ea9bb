SELECT product_id, district_id, month, consumption, stock_beginning, orders_received, stock_end,
       stockout, rainfall_mm, report_id, reported_at, n_versions
FROM winners
