SELECT row_number() OVER (ORDER BY risk_score DESC NULLS FIRST, product_id NULLS FIRST)::INT
           AS rank_no, *
FROM product_risks ORDER BY rank_no LIMIT 10
