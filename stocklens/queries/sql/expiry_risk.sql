SELECT * EXCLUDE (unit_cost_fcfa), excess_units * unit_cost_fcfa AS excess_value_fcfa FROM (
    SELECT product_id, district_id, unit_cost_fcfa,
           max(stock_end) FILTER (age = 0) AS current_stock, avg(demand) AS avg_consumption,
           ((current_stock * count(demand) - sum(demand) * shelf_life_months)
               // nullif(count(demand), 0))::BIGINT AS excess_units
    FROM (SELECT *, if(consumption >= 0, consumption, NULL) AS demand FROM aged)
    WHERE age < 12 AND shelf_life_months > 0
    GROUP BY product_id, district_id, unit_cost_fcfa, shelf_life_months
) WHERE current_stock > 0 AND excess_units > 0
