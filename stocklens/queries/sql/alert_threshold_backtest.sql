WITH cases AS (
    SELECT m.score, n.flag FROM pair_months m
    JOIN pair_months n ON n.product_id = m.product_id AND n.district_id = m.district_id
     AND n.month = m.month + INTERVAL 1 MONTH
    WHERE m.score IS NOT NULL AND n.flag IS NOT NULL
), counts AS (
    SELECT t::INT AS threshold, (SELECT count(*) FROM cases) AS n_cases,
           (SELECT count(*) FROM cases WHERE score > t) AS n_alerts,
           (SELECT count(*) FROM cases WHERE score > t AND flag = 1) AS n_hits,
           (SELECT count(*) FROM cases WHERE score <= t AND flag = 1) AS n_missed
    FROM range(0, 100, 10) thresholds(t)
)
SELECT *, n_hits / nullif(n_alerts, 0) AS hit_rate, n_hits / nullif(n_hits + n_missed, 0) AS recall
FROM counts
