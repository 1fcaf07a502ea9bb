SELECT (SELECT count(*) FROM products) AS n_products,
       (SELECT count(*) FROM districts) AS n_districts,
       count(*) AS n_rows, avg(stockout) AS stockout_rate,
       min(month) AS first_month, max(month) AS last_month
FROM consumption_monthly
