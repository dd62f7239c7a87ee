-- uses: stream_fact_orders
WITH pauses AS (
    SELECT *, order_timestamp > lag(order_timestamp) OVER guest + INTERVAL 30 MINUTE AS paused
    FROM stream_fact_orders WINDOW guest AS (PARTITION BY customer_id, restaurant_id ORDER BY order_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (paused)
           OVER (PARTITION BY customer_id, restaurant_id ORDER BY order_timestamp) AS visit FROM pauses
)
SELECT customer_id, restaurant_id, min(order_timestamp) AS visit_start, max(order_timestamp) AS visit_end,
       count(DISTINCT order_id) AS total_orders, sum(total_amount)::DECIMAL(20, 2) AS spend
FROM numbered GROUP BY customer_id, restaurant_id, visit
