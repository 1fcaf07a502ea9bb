SELECT name FROM enriched WHERE name IS NOT NULL GROUP BY name ORDER BY min(district_id) LIMIT 5
