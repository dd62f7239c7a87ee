-- uses: fact_order_items
SELECT restaurant_id, item_id, name, price, max(order_date) AS last_sold_date,
       ((SELECT max(order_date) FROM fact_order_items) - last_sold_date)::INTEGER AS idle_days,
       coalesce(sum(quantity), 0)::BIGINT AS lifetime_units
FROM menu_items LEFT JOIN fact_order_items USING (restaurant_id, item_id) GROUP BY restaurant_id, item_id, name, price
HAVING (max(order_date) > (SELECT max(order_date) - 30 FROM fact_order_items)) IS NOT TRUE
