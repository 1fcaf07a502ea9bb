WITH months AS (
    SELECT product_id, district_id, first_day, bool_or(stockout = 1) AS is_out,
           max(first_day) OVER (PARTITION BY product_id, district_id) AS last_month
    FROM winners GROUP BY product_id, district_id, first_day
), unbroken AS (
    SELECT * FROM months WHERE is_out
    QUALIFY date_diff('month', first_day, last_month) + 1
        = row_number() OVER (PARTITION BY product_id, district_id ORDER BY first_day DESC)
)
SELECT product_id, district_id, min(first_day) AS since_month, last_month, count(*)::INT AS n_months
FROM unbroken GROUP BY ALL
