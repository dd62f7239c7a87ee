-- uses: tested_orders
WITH flat AS (
    SELECT origin, locator, order_id, restaurant_id, order_timestamp, order_date, unnest(lines) AS line
    FROM tested_orders
),
typed AS (
    SELECT * EXCLUDE (line), line ->> 'item_id' AS item_id, line ->> 'name' AS item_name,
           line ->> 'category' AS item_category,
           CASE WHEN json_type(line, '$.quantity') LIKE '%INT'
               THEN try_cast(line ->> 'quantity' AS INTEGER) END AS quantity,
           try_cast((line -> 'unit_price')::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
           try_cast((line -> 'subtotal')::VARCHAR AS DECIMAL(10, 2)) AS subtotal
    FROM flat
)
SELECT *, [
    {'rule': 'valid_item_id', 'ok': item_id IS NOT NULL},
    {'rule': 'valid_order_id', 'ok': order_id IS NOT NULL},
    {'rule': 'valid_order_timestamp', 'ok': order_timestamp IS NOT NULL},
    {'rule': 'valid_quantity', 'ok': quantity > 0},
    {'rule': 'valid_restaurant_id', 'ok': restaurant_id IS NOT NULL},
    {'rule': 'valid_subtotal', 'ok': subtotal > 0},
    {'rule': 'valid_unit_price', 'ok': unit_price > 0}
] AS tests, len([test FOR test IN tests IF test.ok IS NOT TRUE]) = 0 AS is_valid
FROM typed
