SELECT product_id, n_points, avg(abs(miss) / greatest(abs(units), pow(2, -52))) AS mape_naive,
       count(*) FILTER (units = 0)::INT AS zero_actuals
FROM (SELECT *, units - lag(units) OVER (PARTITION BY product_id ORDER BY month) AS miss FROM series)
WHERE n_points >= 24 AND point_no > n_points - 6 GROUP BY ALL
