-- Scores every document that shares a term with an item, and keeps each item's best ten.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), counts AS (
    SELECT kind, id, term, count(*) AS tf
    FROM (
        SELECT kind, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
           sum(tf) OVER (PARTITION BY id) AS length,
           count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS n_docs,
           sum(tf) OVER () AS n_terms
    FROM counts
    WHERE kind = 'document'
), scores AS (
    SELECT item.id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * p.tf // (1000 * p.tf + 8 * (10 + 90 * length * n_docs // n_terms)))
           )::BIGINT AS score
    FROM counts item JOIN postings p USING (term)
    WHERE item.kind = 'item'
    GROUP BY ALL
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
