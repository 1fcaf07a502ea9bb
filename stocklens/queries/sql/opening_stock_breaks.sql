SELECT s.product_id, s.district_id, s.month, s.stock_beginning, p.stock_end AS previous_stock_end,
       s.stock_beginning - p.stock_end AS difference
FROM settled s JOIN settled p USING (product_id, district_id)
WHERE p.month = s.month - INTERVAL 1 MONTH AND s.stock_beginning <> p.stock_end
