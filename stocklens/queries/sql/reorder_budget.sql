SELECT category, criticality, count(*) AS n_orders, count(DISTINCT product_id) AS n_products,
       sum(units)::BIGINT AS order_units,
       coalesce(sum(units * unit_cost_fcfa), 0)::BIGINT AS budget_fcfa,
       count(*) - count(unit_cost_fcfa) AS n_unpriced,
       budget_fcfa / nullif(sum(budget_fcfa) OVER (), 0) AS budget_share
FROM pair_orders GROUP BY category, criticality
