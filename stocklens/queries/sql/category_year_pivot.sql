SELECT category,
       sum(consumption) FILTER (year(month) = 2022)::BIGINT AS year_2022,
       sum(consumption) FILTER (year(month) = 2023)::BIGINT AS year_2023,
       sum(consumption) FILTER (year(month) = 2024)::BIGINT AS year_2024,
       sum(consumption) FILTER (year(month) = 2025)::BIGINT AS year_2025
FROM enriched WHERE month IS NOT NULL GROUP BY category
