-- uses: fact_orders
WITH hours AS (
    SELECT restaurant_id, day_of_week, order_hour, is_weekend, count(DISTINCT order_id) AS total_orders,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM fact_orders GROUP BY ALL
)
SELECT *, total_orders / sum(total_orders) OVER (PARTITION BY restaurant_id, day_of_week) AS day_share,
       row_number() OVER (PARTITION BY restaurant_id, day_of_week ORDER BY total_orders DESC, order_hour) = 1 AS is_peak
FROM hours
