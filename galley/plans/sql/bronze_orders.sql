-- uses: raw_orders
SELECT order_id, order_timestamp, restaurant_id, customer_id, order_type, items, total_amount, payment_method,
       order_status,
       CASE WHEN origin = 'historical_orders' THEN TIMESTAMP '2026-05-01' END AS _load_timestamp,
       CASE WHEN origin = 'historical_orders' THEN origin END AS _source_table
FROM raw_orders
