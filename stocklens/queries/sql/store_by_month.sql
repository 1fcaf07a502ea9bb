SELECT date_trunc('month', month)::DATE AS month, district_id, count(*) AS n_rows,
       sum(consumption)::BIGINT AS total_consumption, count(*) FILTER (stockout = 1) AS stockout_rows
FROM consumption_monthly GROUP BY ALL
