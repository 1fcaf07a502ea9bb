WITH histories AS (
    SELECT *, list_reverse(list(units) OVER (PARTITION BY product_id ORDER BY month))[2:] AS past
    FROM series
)
SELECT product_id, month, units AS total_consumption,
       past[1] AS lag_1, past[2] AS lag_2, past[3] AS lag_3, past[6] AS lag_6, past[12] AS lag_12,
       list_avg(past[:3]) AS roll_mean_3, list_avg(past[:6]) AS roll_mean_6,
       list_stddev_samp(past[:3]) AS roll_std_3, list_stddev_samp(past[:6]) AS roll_std_6,
       month(month)::INT AS month_num, quarter(month)::INT AS quarter,
       CASE WHEN n_points < 24 THEN 'skipped' WHEN point_no > n_points - 6 THEN 'test'
            ELSE 'train' END AS split
FROM histories WHERE point_no > 12
