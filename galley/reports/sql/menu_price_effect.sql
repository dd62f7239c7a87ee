-- uses: fact_order_items
WITH near AS (
    SELECT restaurant_id, item_id, quantity, order_date >= DATE '2026-03-01' AS is_after
    FROM fact_order_items WHERE order_date - DATE '2026-03-01' BETWEEN -56 AND 55
),
dishes AS (
    SELECT restaurant_id, item_id, coalesce(sum(quantity) FILTER (NOT is_after), 0) AS units_before,
           coalesce(sum(quantity) FILTER (is_after), 0) AS units_after
    FROM near GROUP BY ALL
),
prices AS (
    SELECT restaurant_id, item_id, old.price AS old_price, new.price AS new_price,
           coalesce(units_before, 0) AS before, coalesce(units_after, 0) AS after
    FROM menu_items_prior AS old JOIN menu_items AS new USING (restaurant_id, item_id)
    LEFT JOIN dishes USING (restaurant_id, item_id)
    WHERE old.price > 0 AND new.price > 0
),
trends AS (
    SELECT restaurant_id, sum(after) / sum(before) AS trend
    FROM prices WHERE old_price = new_price GROUP BY ALL HAVING sum(before) > 0
)
SELECT item_id, if(new_price > old_price, 'raised', 'lowered') AS direction, count(*) AS branches,
       avg(new_price::DOUBLE / old_price::DOUBLE - 1) AS price_change, sum(before)::BIGINT AS units_before,
       sum(after)::BIGINT AS units_after, sum(before * trend) AS expected_units,
       sum(after) / nullif(sum(before * trend), 0) - 1 AS demand_change
FROM prices JOIN trends USING (restaurant_id) WHERE old_price != new_price GROUP BY item_id, direction
