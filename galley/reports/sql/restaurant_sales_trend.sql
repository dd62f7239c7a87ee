-- uses: fact_orders
WITH daily AS (
    SELECT restaurant_id, order_date, count(DISTINCT order_id) AS total_orders,
           sum(total_amount)::DECIMAL(20, 2) AS revenue,
           (rank() OVER (PARTITION BY order_date ORDER BY sum(total_amount) DESC))::INTEGER AS day_rank
    FROM fact_orders GROUP BY restaurant_id, order_date
)
SELECT today.restaurant_id, today.order_date, today.total_orders, today.revenue,
       (sum(past.revenue) FILTER (today.order_date - past.order_date < 7))::DECIMAL(20, 2) AS revenue_7d,
       sum(IF(today.order_date - past.order_date = 7, past.revenue, 0))::DECIMAL(20, 2) AS revenue_week_before,
       (sum(past.revenue) FILTER (past.order_date >= date_trunc('month', today.order_date)))::DECIMAL(20, 2)
           AS month_to_date,
       today.day_rank
FROM daily AS today
JOIN daily AS past ON past.restaurant_id = today.restaurant_id AND past.order_date <= today.order_date
GROUP BY ALL
