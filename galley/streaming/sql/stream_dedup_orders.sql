-- uses: stream_fact_orders
SELECT order_id, order_timestamp, restaurant_id, customer_id, total_amount, order_status, partition_id, message_offset
FROM stream_fact_orders ANTI JOIN historical_orders USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY enqueued_at, partition_id, message_offset) = 1
