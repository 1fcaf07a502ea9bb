SELECT * EXCLUDE (lead_time_days),
       (SELECT last_month + INTERVAL 1 MONTH FROM span)::DATE + days_left::INT AS runs_out_on,
       if(days_left <= 7, 'seven_days', 'lead_time') AS warning
FROM (
    SELECT product_id, district_id, lead_time_days,
           max(stock_end) FILTER (age = 0) AS current_stock, avg(consumption) AS avg_consumption,
           (30 * current_stock * count(consumption) // nullif(sum(consumption), 0))::BIGINT
               AS days_left
    FROM aged WHERE age < 3 GROUP BY product_id, district_id, lead_time_days
) WHERE current_stock > 0 AND avg_consumption > 0 AND (days_left <= 7 OR days_left < lead_time_days)
