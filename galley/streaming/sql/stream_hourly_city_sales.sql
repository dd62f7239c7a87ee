-- uses: stream_fact_orders
WITH timed AS (SELECT *, enqueued_at > order_timestamp + INTERVAL 2 HOUR AS late FROM stream_fact_orders)
SELECT coalesce(city, 'unknown') AS city, date_trunc('hour', order_timestamp) AS hour_start,
       count(*) FILTER (NOT late) AS order_rows, sum(IF(late, 0, total_amount))::DECIMAL(20, 2) AS revenue,
       count(*) FILTER (late) AS late_rows, sum(IF(late, total_amount, 0))::DECIMAL(20, 2) AS late_revenue
FROM timed LEFT JOIN restaurants USING (restaurant_id) GROUP BY 1, 2
