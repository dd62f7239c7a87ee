-- uses: fact_order_items
WITH priced AS (
    SELECT restaurant_id, item_id, quantity, unit_price,
           IF(order_date < DATE '2026-03-01', earlier.price, later.price) AS listed
    FROM fact_order_items
    LEFT JOIN menu_items_prior AS earlier USING (restaurant_id, item_id)
    LEFT JOIN menu_items AS later USING (restaurant_id, item_id)
)
SELECT restaurant_id, item_id, count(*) AS line_count, count(*) FILTER (listed IS NULL) AS unlisted_lines,
       count(*) FILTER (unit_price < listed) AS under_lines, count(*) FILTER (unit_price > listed) AS over_lines,
       coalesce(sum((unit_price - listed) * quantity), 0)::DECIMAL(20, 2) AS net_difference
FROM priced GROUP BY ALL HAVING unlisted_lines + under_lines + over_lines > 0
