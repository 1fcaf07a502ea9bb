WITH earlier AS (
    SELECT sum(consumption) AS units, avg(stockout) AS rate FROM consumption_monthly
    WHERE month = (SELECT max(month) - INTERVAL 1 MONTH FROM consumption_monthly)
)
SELECT strftime(month, '%Y-%m') AS report_month,
       coalesce(sum(consumption), 0)::BIGINT AS total_consumption,
       coalesce(sum(consumption_value), 0)::BIGINT AS total_value_fcfa,
       round_even(avg(fill_rate) * 1000, 0) / 1000 AS overall_fill_rate,
       round_even(avg(stockout) * 1000, 0) / 1000 AS overall_stockout_rate,
       count(DISTINCT product_id) FILTER (stockout = 1) AS products_in_stockout,
       count(DISTINCT district_id) FILTER (stockout = 1) AS districts_affected,
       count(*) FILTER (stockout = 1 AND criticality = 'Vital') AS critical_stockouts,
       round_even((coalesce(sum(consumption), 0) / (SELECT nullif(units, 0) FROM earlier) - 1)
                  * 1000, 0) / 1000 AS consumption_mom_change,
       round_even((avg(stockout) - (SELECT rate FROM earlier)) * 1000, 0) / 1000
           AS stockout_mom_change
FROM latest GROUP BY month
