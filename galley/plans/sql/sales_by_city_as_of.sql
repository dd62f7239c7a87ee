-- uses: fact_orders, customer_city_history
SELECT order_date, version IS NOT NULL AS known_customer, city, count(*) AS order_rows,
       count(DISTINCT placed.customer_id) AS customers, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM fact_orders AS placed
LEFT JOIN customer_city_history AS lived ON lived.customer_id = placed.customer_id
    AND order_timestamp >= coalesce(valid_from, '-infinity') AND order_timestamp < coalesce(valid_to, 'infinity')
GROUP BY ALL
