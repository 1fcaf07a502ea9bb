SELECT make_timestamp(epoch_us(reported_at))::DATE AS report_day, count(*) AS n_reports,
       sum(deliveries - 1)::BIGINT AS n_redelivered, count(*) FILTER (consumption < 0) AS n_negative,
       count(*) FILTER (product_id || district_id || month IS NULL OR consumption + stock_beginning
           + orders_received + stock_end + stockout + rainfall_mm IS NULL) AS n_incomplete,
       count(*) FILTER (product_id IS NOT NULL AND NOT product_listed
           OR district_id IS NOT NULL AND NOT district_listed) AS n_unlisted,
       count(*) FILTER (make_timestamp(epoch_us(reported_at)) >= first_day + INTERVAL 2 MONTH)
           AS n_overdue
FROM measured
JOIN (SELECT report_id, count(*) AS deliveries FROM consumption_reports GROUP BY ALL)
USING (report_id) GROUP BY report_day
