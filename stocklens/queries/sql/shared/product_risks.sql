SELECT * EXCLUDE (points),
       round_even(CASE WHEN abs(points - floor(points) - 0.5) <= 1e-9
                       THEN floor(points) + 0.5 ELSE points END, 0)::BIGINT AS risk_score
FROM (
    SELECT product_id, product_name, criticality,
           sum(stockout)::BIGINT AS total_stockouts,
           avg(days_of_stock) AS avg_days_of_stock,
           avg(fill_rate) AS avg_fill_rate,
           sum(consumption)::BIGINT AS total_consumption,
           (1 - avg_fill_rate) * 40 + total_stockouts * 10
               + CASE WHEN avg_days_of_stock >= 15 THEN 0
                      ELSE (15 - avg_days_of_stock) * 2 END AS points
    FROM latest GROUP BY product_id, product_name, criticality
)
