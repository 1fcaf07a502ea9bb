SELECT selection_id, month, coalesce(sum(consumption), 0)::BIGINT AS consumption,
       avg(stockout) AS stockout_rate
FROM selected GROUP BY ALL
