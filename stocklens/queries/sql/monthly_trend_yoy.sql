SELECT first_day AS month, sum(consumption)::BIGINT AS total_consumption,
       sum(consumption_value)::BIGINT AS total_value,
       round(avg(stockout * 1000)) / 1000 AS stockout_rate,
       lag(total_consumption, 12) OVER (ORDER BY first_day) AS consumption_yoy,
       round(1000 * (total_consumption - consumption_yoy) / nullif(consumption_yoy, 0)) / 1000
           AS yoy_growth
FROM enriched WHERE product_listed AND first_day IS NOT NULL GROUP BY first_day ORDER BY first_day
