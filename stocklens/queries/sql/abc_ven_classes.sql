WITH spending AS (
    SELECT product_id, criticality, sum(consumption_value)::BIGINT AS value_fcfa FROM enriched
    WHERE month >= (SELECT last_month - INTERVAL 11 MONTH FROM span)
    GROUP BY ALL HAVING value_fcfa > 0
), running AS (
    SELECT *, row_number() OVER dearest AS rank_no, sum(value_fcfa) OVER dearest AS so_far,
           sum(value_fcfa) OVER () AS overall
    FROM spending WINDOW dearest AS (ORDER BY value_fcfa DESC, product_id)
)
SELECT product_id, value_fcfa, rank_no, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - value_fcfa) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - value_fcfa) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class,
       CASE criticality WHEN 'Vital' THEN 'V' WHEN 'Essentiel' THEN 'E'
                        WHEN 'Non-essentiel' THEN 'N' END AS ven_class
FROM running
