-- uses: stream_fact_orders
SELECT restaurant_id, order_date, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue, max(order_timestamp) AS last_order_at
FROM stream_fact_orders GROUP BY ALL
