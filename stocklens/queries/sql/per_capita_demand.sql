WITH counted AS (
    SELECT * FROM enriched WHERE pop > 0 AND category IS NOT NULL
), cells AS (
    SELECT d.district_id, d.name AS district_name, c.category, d.pop,
           count(r.district_id) AS n_records,
           coalesce(sum(r.consumption), 0)::BIGINT AS total_consumption
    FROM districts d CROSS JOIN (SELECT DISTINCT category FROM counted) c
    LEFT JOIN counted r ON r.district_id = d.district_id AND r.category = c.category
    WHERE d.pop > 0 GROUP BY ALL
)
SELECT *, total_consumption / pop AS per_capita,
       sum(total_consumption) OVER nation / sum(pop) OVER nation AS national_per_capita,
       per_capita / nullif(national_per_capita, 0) AS ratio_to_national
FROM cells WINDOW nation AS (PARTITION BY category)
