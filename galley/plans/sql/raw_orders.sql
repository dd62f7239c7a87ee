-- uses: decoded_messages
SELECT 'order_events' AS origin, partition_id || ':' || message_offset AS locator, * EXCLUDE (message_value, text, doc)
FROM decoded_messages
UNION ALL BY NAME
SELECT 'historical_orders' AS origin, order_id AS locator,
       * REPLACE (timezone('UTC', order_timestamp) AS order_timestamp, total_amount::VARCHAR::DOUBLE AS total_amount)
FROM historical_orders
