SELECT month, coalesce(sum(consumption), 0)::BIGINT AS consumption, avg(stockout) AS stockout_rate
FROM sliced GROUP BY month ORDER BY month
