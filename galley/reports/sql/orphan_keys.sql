-- uses: fact_orders, fact_order_items, fact_reviews
WITH lookups (relation, child_key, found) AS (
    SELECT 'orders_customer', customer_id, customer_id IN (SELECT customer_id FROM customers) FROM fact_orders
    UNION ALL
    SELECT 'reviews_customer', customer_id, customer_id IN (SELECT customer_id FROM customers)
    FROM fact_reviews
    UNION ALL
    SELECT 'orders_restaurant', restaurant_id, restaurant_id IN (SELECT restaurant_id FROM restaurants)
    FROM fact_orders
    UNION ALL
    SELECT 'reviews_restaurant', restaurant_id, restaurant_id IN (SELECT restaurant_id FROM restaurants)
    FROM fact_reviews
    UNION ALL SELECT 'lines_order', order_id, order_id IN (SELECT order_id FROM fact_orders) FROM fact_order_items
    UNION ALL SELECT 'reviews_order', order_id, order_id IN (SELECT order_id FROM fact_orders) FROM fact_reviews
    UNION ALL SELECT 'lines_menu', to_json([restaurant_id, item_id])::VARCHAR,
                     [restaurant_id, item_id] IN (SELECT [restaurant_id, item_id] FROM menu_items) FROM fact_order_items
)
SELECT relation, count(*) AS checked_rows, count(*) - count(child_key) AS null_rows,
       count(child_key) FILTER (NOT found) AS orphan_rows, count(DISTINCT child_key) FILTER (NOT found) AS orphan_keys
FROM lookups GROUP BY relation
