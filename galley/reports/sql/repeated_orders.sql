-- uses: tested_orders
SELECT order_id, count(*) AS row_count, bool_or(origin = 'historical_orders') AS in_history,
       CASE WHEN count(DISTINCT (order_timestamp, restaurant_id, customer_id, total_amount)) > 1 THEN 'conflict'
            WHEN count(DISTINCT order_status) > 1 THEN 'status_update' ELSE 'copy' END AS kind,
       (sum(total_amount) - max(total_amount))::DECIMAL(20, 2) AS excess_revenue
FROM tested_orders WHERE len(failures) = 0 GROUP BY order_id HAVING count(*) > 1
