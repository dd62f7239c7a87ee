WITH loads (dimension, entity_id, item_id, name, city, price, load_timestamp) AS (
    SELECT 'dim_customers', customer_id, '', name, city, NULL, TIMESTAMP '2026-03-01' FROM customers_prior
    UNION ALL SELECT 'dim_customers', customer_id, '', name, city, NULL, TIMESTAMP '2026-04-17' FROM customers
    UNION ALL SELECT 'dim_restaurants', restaurant_id, '', name, city, NULL, TIMESTAMP '2026-04-17' FROM restaurants
    UNION ALL
    SELECT 'dim_menu_items', restaurant_id, item_id, name, NULL, price, TIMESTAMP '2026-03-01'
    FROM menu_items_prior
    UNION ALL SELECT 'dim_menu_items', restaurant_id, item_id, name, NULL, price, TIMESTAMP '2026-04-17' FROM menu_items
)
SELECT * FROM loads QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY dimension, entity_id, item_id)
