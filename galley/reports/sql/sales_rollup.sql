-- uses: fact_orders
SELECT date_trunc('month', order_date)::DATE AS order_month,
       CASE grouping(country, city, restaurant_id) WHEN 0 THEN 'restaurant' WHEN 1 THEN 'city' WHEN 3 THEN 'country'
            ELSE 'chain' END AS level,
       country, city, restaurant_id, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM fact_orders JOIN restaurants USING (restaurant_id)
GROUP BY order_month, ROLLUP (country, city, restaurant_id)
