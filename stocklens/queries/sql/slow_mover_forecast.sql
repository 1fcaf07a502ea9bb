WITH points AS (
    SELECT product_id, district_id, consumption AS x, row_number() OVER pair AS position,
           abs(consumption - lag(consumption) OVER pair) AS change,
           count(*) FILTER (consumption > 0) OVER pair AS n_demands
    FROM settled WHERE consumption >= 0
    WINDOW pair AS (PARTITION BY product_id, district_id ORDER BY month)
), demands AS (
    SELECT *, position
        - lag(position, 1, 0) OVER (PARTITION BY product_id, district_id ORDER BY position) AS gap
    FROM points WHERE x > 0
), states AS (
    -- In closed form, a value weighs 0.1 (the first one 1), times 0.9 for each later update.
    SELECT product_id, district_id, p.position, p.x, p.change,
           sum(d.x * if(d.n_demands = 1, 1, 0.1) * pow(0.9, p.n_demands - d.n_demands)) AS size,
           sum(gap * if(d.n_demands = 1, 1, 0.1) * pow(0.9, p.n_demands - d.n_demands)) AS wait,
           sum(if(d.n_demands = 1, 1 / gap, 0.1) * pow(0.9, p.position - d.position)) AS chance
    FROM points p
    LEFT JOIN (SELECT * RENAME (product_id AS product, district_id AS district) FROM demands) d
        ON product = product_id AND district = district_id AND d.position <= p.position
    GROUP BY ALL
), misses AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, district_id) - position < 6 AS is_tested,
           abs(x - lag(size / wait) OVER pair) AS croston_miss,
           abs(x - lag(size * chance) OVER pair) AS tsb_miss
    FROM states
    WINDOW pair AS (PARTITION BY product_id, district_id ORDER BY position)
)
SELECT product_id, district_id, count(*) AS n_points, count(*) FILTER (x = 0) AS n_zeros,
       arg_max(size / wait, position) AS croston, arg_max(size * chance, position) AS tsb,
       avg(croston_miss) FILTER (is_tested) / nullif(avg(change) FILTER (NOT is_tested), 0)
           AS mase_croston,
       avg(tsb_miss) FILTER (is_tested) / nullif(avg(change) FILTER (NOT is_tested), 0) AS mase_tsb
FROM misses GROUP BY product_id, district_id
HAVING n_points >= 12 AND 4 * n_zeros >= n_points AND max(x) FILTER (NOT is_tested) > 0
