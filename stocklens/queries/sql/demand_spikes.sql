SELECT product_id, district_id, month, consumption, avg(consumption) OVER recent AS roll_mean_6,
       stddev_samp(consumption) OVER recent AS roll_std_6,
       round((consumption - roll_mean_6) / nullif(roll_std_6, 0), 6) AS z_score
FROM settled WHERE consumption IS NOT NULL
WINDOW recent AS (PARTITION BY product_id, district_id ORDER BY month
                  ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 6 AND abs(z_score) > 4
