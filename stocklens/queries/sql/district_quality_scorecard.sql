SELECT district_id, first_day AS month, count(*) AS n_rows,
       count(*) FILTER (consumption < 0) AS negative_rows,
       9 * count(*) - count(product_id) - count(district_id) - count(e.month) - count(consumption)
           - count(stock_beginning) - count(orders_received) - count(stock_end) - count(stockout)
           - count(rainfall_mm) AS missing_cells,
       count(*) - count(DISTINCT (product_id, e.month)) AS duplicate_rows,
       count(product_id) FILTER (NOT product_listed) AS unlisted_product_rows
FROM enriched e GROUP BY district_id, first_day
