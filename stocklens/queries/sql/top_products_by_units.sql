SELECT row_number() OVER (ORDER BY sum(units) DESC, product_id)::INT AS rank_no, product_id,
       product_name, sum(units)::BIGINT AS total_consumption, n_points,
       n_points >= 24 AS can_backtest
FROM series GROUP BY product_id, product_name, n_points ORDER BY rank_no LIMIT 20
