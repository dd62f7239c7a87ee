-- uses: decoded_messages
SELECT partition_id, message_offset, enqueued_at, octet_length(message_value)::INTEGER AS value_bytes,
       text AS value_text,
       order_id, order_timestamp, restaurant_id, order_status
FROM decoded_messages ORDER BY enqueued_at, partition_id, message_offset LIMIT 20
