-- uses: stream_fact_orders
SELECT review_id, partition_id, message_offset, order_id, placed.restaurant_id, total_amount, rating,
       (epoch_us(review_timestamp) - epoch_us(order_timestamp)) // 1000000 AS wait_seconds
FROM reviews JOIN stream_fact_orders AS placed USING (order_id)
WHERE timezone('UTC', review_timestamp) BETWEEN order_timestamp AND order_timestamp + INTERVAL 168 HOUR
