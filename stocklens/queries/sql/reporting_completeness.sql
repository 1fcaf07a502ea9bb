WITH marks AS (
    SELECT product_id, district_id, month, unnest([0, 1, 2, 3]) AS age FROM pair_months
), states AS (
    SELECT product_id, district_id, (month + to_months(age))::DATE AS month,
           bool_or(age > 0) AS expected, bool_or(age = 0) AS reported
    FROM marks GROUP BY ALL
), cells AS (
    SELECT district_id, unnest((SELECT list(month) FROM calendar)) AS month FROM districts
)
SELECT district_id, month, count(*) FILTER (expected) AS n_expected,
       count(*) FILTER (expected AND NOT reported) AS n_missing,
       count(*) FILTER (reported) AS n_reported,
       (n_expected - n_missing) / nullif(n_expected, 0) AS completeness
FROM cells LEFT JOIN states USING (district_id, month) GROUP BY district_id, month
