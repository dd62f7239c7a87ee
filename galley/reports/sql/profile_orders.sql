SELECT count(*) AS order_count, timezone('UTC', min(order_timestamp)) AS first_order,
       timezone('UTC', max(order_timestamp)) AS last_order, sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       count(*) - count(order_timestamp) AS missing_timestamps, count(*) - count(total_amount) AS missing_amounts
FROM historical_orders
