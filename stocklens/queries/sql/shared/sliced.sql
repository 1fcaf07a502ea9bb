SELECT * FROM enriched
WHERE name IN (SELECT name FROM default_names)
  AND category IN ('Antiparasitaire', 'Anti-infectieux')
  AND month BETWEEN DATE '2024-01-01' AND DATE '2024-12-01'
