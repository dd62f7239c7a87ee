-- uses: stream_fact_orders
WITH staged AS (
    SELECT order_id, enqueued_at, IF(order_status = 'confirm', 'confirmed', order_status) AS status,
           list_position(['pending', 'confirmed', 'preparing', 'ready', 'delivered', 'completed'], status) AS step
    FROM stream_fact_orders
)
SELECT order_id, arg_max(status, step) AS stage, max(step) < 5 AS is_open, min(enqueued_at) AS first_seen,
       first(enqueued_at ORDER BY step DESC, enqueued_at) AS stage_since, count(*) AS messages
FROM staged GROUP BY order_id
