WITH histories AS (
    SELECT product_id, district_id, month, consumption,
           list(consumption::DOUBLE) OVER (PARTITION BY product_id, district_id ORDER BY month) AS past
    FROM settled WHERE consumption IS NOT NULL
), levels AS (
    SELECT *, list_reduce(past, lambda level, x: level + alpha * (x - level)) AS level
    FROM (SELECT *, unnest(range(1, 10)) / 10 AS alpha FROM histories)
), errors AS (
    SELECT *, consumption
        - lag(level) OVER (PARTITION BY product_id, district_id, alpha ORDER BY month) AS miss
    FROM levels
), fits AS (
    SELECT product_id, district_id, count(*) AS n_points, alpha, arg_max(level, month) AS forecast,
           sum(miss * miss) AS sse
    FROM errors GROUP BY product_id, district_id, alpha HAVING count(*) >= 12
    QUALIFY sse <= min(sse) OVER (PARTITION BY product_id, district_id) * (1 + 1e-9)
)
SELECT * EXCLUDE (sse), sqrt(sse / (n_points - 1)) AS rmse FROM fits
QUALIFY alpha = min(alpha) OVER (PARTITION BY product_id, district_id)
