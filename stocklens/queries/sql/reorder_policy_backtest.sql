WITH points AS (
    SELECT product_id, district_id, consumption, stock_beginning,
           ceil(lead_time_days / 30)::BIGINT AS lead, year(month) * 12 + month(month) AS now,
           row_number() OVER (PARTITION BY product_id, district_id ORDER BY month) AS step
    FROM settled JOIN products USING (product_id)
    WHERE consumption >= 0 AND lead_time_days > 0
)
SELECT product_id, district_id, policy, count(*) AS n_months,
       count(*) FILTER (stock = 0) AS stockout_months, sum(unmet)::BIGINT AS unmet_units,
       sum(placed[-1].units)::BIGINT AS ordered_units, avg(stock) AS avg_stock
FROM (
    -- placed lists all orders so far, and received sums those that have arrived.
    WITH RECURSIVE replay AS (
        SELECT product_id, district_id, unnest(['alert', 'top_up']) AS policy, 0::BIGINT AS done,
               greatest(stock_beginning, 0) AS stock, 0::BIGINT AS unmet, 0::BIGINT AS received,
               []::STRUCT(due BIGINT, units BIGINT)[] AS placed
        FROM points WHERE step = 1
        UNION ALL
        SELECT product_id, district_id, policy, step, closing, closing - balance, arrived,
               list_append(placed, {'due': now + lead, 'units': CASE policy
                   WHEN 'alert' THEN if(closing = 0, 2 * consumption, 0)
                   ELSE greatest(0, (lead + 1) * consumption - closing - pending) END})
        FROM (
            SELECT *, coalesce(list_sum([o.units FOR o IN placed IF o.due <= now]), 0) AS arrived,
                   coalesce(list_sum([o.units FOR o IN placed IF o.due > now]), 0) AS pending,
                   stock + arrived - received - consumption AS balance,
                   greatest(balance, 0) AS closing
            FROM replay JOIN points USING (product_id, district_id) WHERE step = done + 1
        )
    )
    FROM replay WHERE done > 0
)
GROUP BY ALL
