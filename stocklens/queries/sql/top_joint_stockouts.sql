WITH absences AS (
    SELECT DISTINCT category, product_id AS id, (district_id, date_trunc('month', month)) AS occasion
    FROM consumption_monthly JOIN products USING (product_id)
    WHERE stockout = 1 AND district_id IS NOT NULL AND month IS NOT NULL AND category IS NOT NULL
), twos AS (
    SELECT category, occasion, [a.id, b.id] AS ids
    FROM absences a JOIN absences b USING (category, occasion) WHERE a.id < b.id
), threes AS (
    SELECT category, occasion, list_append(ids, id) AS ids
    FROM twos JOIN absences USING (category, occasion) WHERE twos.ids[2] < id
), ranked AS (
    SELECT category, ids, count(*) AS n_together,
           row_number() OVER (PARTITION BY category, len(ids) ORDER BY count(*) DESC, ids) AS rank_no
    FROM (FROM twos UNION ALL FROM threes)
    GROUP BY category, ids HAVING n_together >= 3 QUALIFY rank_no <= 20
)
SELECT category, len(ids)::INTEGER AS set_size, rank_no::INTEGER AS rank_no,
       ids[1] AS product_1, ids[2] AS product_2, ids[3] AS product_3, n_together,
       n_together / count(DISTINCT occasion) AS overlap
FROM ranked JOIN absences USING (category) WHERE list_contains(ids, id)
GROUP BY category, ids, rank_no, n_together
