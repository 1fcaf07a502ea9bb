SELECT product_id, product_name, criticality, category,
       sum(stockout)::BIGINT AS districts_in_stockout,
       round(round(avg(cover) * 10, 8)) / 10 AS avg_days_of_stock,
       sum(consumption)::BIGINT AS total_demand
FROM latest WHERE product_listed
GROUP BY product_id, product_name, criticality, category HAVING sum(stockout) > 0
ORDER BY list_position(['Vital', 'Essentiel'], criticality) NULLS LAST,
         districts_in_stockout DESC, product_id
