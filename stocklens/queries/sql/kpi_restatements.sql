WITH touched AS (
    SELECT month, count(s.stored) AS n_replaced, count(*) - count(s.stored) AS n_added
    FROM winners LEFT JOIN (SELECT DISTINCT product_id, district_id, month, 1 AS stored FROM records) s
    USING (product_id, district_id, month) GROUP BY month
), published AS (
    SELECT month, coalesce(sum(consumption), 0)::BIGINT AS units, avg(stockout) AS rate
    FROM records GROUP BY month
), restated AS (
    SELECT month, coalesce(sum(consumption), 0)::BIGINT AS units, avg(stockout) AS rate
    FROM merged GROUP BY month
)
SELECT t.*, p.units AS consumption_before, r.units AS consumption_after,
       p.rate AS stockout_rate_before, r.rate AS stockout_rate_after
FROM touched t JOIN published p USING (month) JOIN restated r USING (month)
