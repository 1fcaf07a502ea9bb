WITH mended AS (
    SELECT DISTINCT
        coalesce(p.product_id, (
            SELECT if(count(*) = 1, min(m.product_id), NULL) FROM products m
            WHERE lower(trim(m.product_id, ' ')) = lower(trim(r.product_id, ' ')))) AS product_id,
        coalesce(d.district_id, (
            SELECT if(count(*) = 1, min(m.district_id), NULL) FROM districts m
            WHERE lower(trim(m.district_id, ' ')) = lower(trim(r.district_id, ' ')))) AS district_id,
        date_trunc('month', r.month)::DATE AS month,
        if(consumption >= 0, consumption, NULL) AS used,
        if(stock_beginning >= 0, stock_beginning, NULL) AS opening,
        if(orders_received >= 0, orders_received, NULL) AS received,
        if(stock_end >= 0, stock_end, NULL) AS closing,
        stockout AS flag, rainfall_mm
    FROM records r
    LEFT JOIN products p ON p.product_id = r.product_id
    LEFT JOIN districts d ON d.district_id = r.district_id
), kept AS (
    SELECT * FROM mended
    WHERE product_id IS NOT NULL AND district_id IS NOT NULL AND month IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY product_id, district_id, month) = 1
)
SELECT product_id, district_id, month,
       coalesce(used, if(closing BETWEEN 1 AND opening + received,
                         opening + received - closing, NULL)) AS consumption,
       coalesce(opening, if(closing > 0 AND closing + used >= received,
                            closing + used - received, NULL)) AS stock_beginning,
       coalesce(received, if(closing > 0 AND closing + used >= opening,
                             closing + used - opening, NULL)) AS orders_received,
       if(opening + received - used IS NULL, closing,
          greatest(0, opening + received - used)) AS stock_end,
       CASE WHEN stock_end = 0 THEN 1 WHEN stock_end > 0 THEN 0 ELSE flag END AS stockout,
       rainfall_mm,
       [consumption, stock_beginning, orders_received, stock_end, stockout]
           IS DISTINCT FROM [used, opening, received, closing, flag] AS rebalanced
FROM kept
