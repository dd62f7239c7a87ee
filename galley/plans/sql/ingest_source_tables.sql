WITH sizes (source_table, row_count, filled) AS (
    SELECT 'customers', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM customers
    UNION ALL SELECT 'restaurants', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM restaurants
    UNION ALL SELECT 'menu_items', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM menu_items
    UNION ALL SELECT 'historical_orders', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM historical_orders
    UNION ALL SELECT 'reviews', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM reviews
)
SELECT source_table, row_count, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells,
       TIMESTAMP '2026-05-02' AS load_timestamp
FROM sizes
