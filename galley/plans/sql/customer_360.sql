-- uses: customer_order_stats, favorite_restaurant, favorite_item, fact_reviews
WITH ratings AS (
    SELECT customer_id, count(*) AS reviews, (200 * sum(rating) + count(*)) // (2 * count(*)) * 0.01 AS mean
    FROM fact_reviews GROUP BY customer_id
)
SELECT customer_id, name AS customer_name, email, city, join_date, coalesce(total_orders, 0) AS total_orders,
       coalesce(lifetime_spend, 0)::DECIMAL(20, 2) AS lifetime_spend,
       coalesce(avg_order_value, 0)::DECIMAL(10, 2) AS avg_order_value, last_order_date, loyalty_tier,
       coalesce(mean, 0)::DECIMAL(10, 2) AS avg_rating_given, coalesce(reviews, 0) AS total_reviews,
       restaurant_name, dish.favorite_item, coalesce(stats.lifetime_spend >= 5000, false) AS is_vip
FROM customers
LEFT JOIN customer_order_stats AS stats USING (customer_id)
LEFT JOIN ratings USING (customer_id)
LEFT JOIN favorite_restaurant USING (customer_id)
LEFT JOIN favorite_item AS dish USING (customer_id)
