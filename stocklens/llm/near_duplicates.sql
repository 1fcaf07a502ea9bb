-- The groups of near duplicates in DuckDB's SQL, from every pair that shares a shingle. It checks
-- the prefix join on small tables with unique ids, and compares words where that compares hashes.
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents
), windows AS (
  SELECT doc_id, unnest(list_transform(
           generate_series(1, greatest(len(words) - 4, 1)),
           lambda place: array_to_string(list_slice(words, place, place + 4), ' '))) AS shingle
  FROM split WHERE len(words) > 0
), shingles AS (
  SELECT DISTINCT doc_id, shingle FROM windows
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
  FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
  SELECT one, other
  FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
  SELECT doc_id, doc_id AS reached_id FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links ON one = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
