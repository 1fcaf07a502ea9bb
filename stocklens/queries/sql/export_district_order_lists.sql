SELECT district_id, product_id, nullif(product_name, '') AS product_name,
       nullif(criticality, '') AS criticality, units AS order_units,
       units * unit_cost_fcfa AS order_value_fcfa
FROM pair_orders WHERE district_listed
