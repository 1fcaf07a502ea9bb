SELECT f.*, count(line_no) AS n_lines, count(line_no) - count(reason) AS n_loaded,
       count(reason) AS n_rejected
FROM (SELECT min(file_id) AS file_id, min(uploaded_at) AS first_uploaded_at, count(*) AS n_uploads
      FROM consumption_files WHERE content IS NOT NULL GROUP BY content) f
LEFT JOIN record_lines USING (file_id) GROUP BY ALL
