-- The lines of both kinds of upload, each with its unquoted fields and those of its header.
WITH cut AS (
    SELECT kind, file_id, uploaded_at,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM (SELECT 'records' AS kind, * FROM consumption_files
          UNION ALL SELECT 'products', * FROM product_files)
), numbered AS (
    SELECT kind, file_id, uploaded_at, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM cut
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"][^,]*|),)*') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1)
    ] END AS fields
    FROM numbered
)
SELECT l.* EXCLUDE (fields), h.fields AS header,
       [CASE WHEN f NOT IN ('', 'NA', 'NaN') THEN f END FOR f IN l.fields] AS fields,
       coalesce(len(l.fields) = len(h.fields), false) AS in_shape
FROM split l JOIN split h ON h.kind = l.kind AND h.file_id = l.file_id AND h.line_no = 1
WHERE l.line_no > 1 AND l.line <> ''
