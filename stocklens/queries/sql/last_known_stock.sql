SELECT product_id, district_id, month, stock_end,
       date_diff('month', month, (SELECT last_month FROM span))::INT AS months_stale,
       stock_end * unit_cost_fcfa AS stock_value_fcfa
FROM settled LEFT JOIN products USING (product_id) WHERE stock_end IS NOT NULL
QUALIFY month = max(month) OVER (PARTITION BY product_id, district_id)
