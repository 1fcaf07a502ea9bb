SELECT * FROM (
    SELECT product_id, district_id, month, stock_end,
           greatest(0, stock_beginning + orders_received - consumption) AS expected_stock_end,
           stockout, (expected_stock_end = 0)::INT AS expected_stockout,
           CASE WHEN stock_end = expected_stock_end AND stockout = expected_stockout THEN NULL
                WHEN stock_end = expected_stock_end THEN 'stockout'
                WHEN stockout = expected_stockout THEN 'stock_end' ELSE 'both' END AS mismatch
    FROM consumption_monthly WHERE stock_beginning + orders_received - consumption IS NOT NULL
) WHERE mismatch IS NOT NULL
