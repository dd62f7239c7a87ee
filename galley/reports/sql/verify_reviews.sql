-- uses: fact_orders
WITH tests_passed AS (
    SELECT review_id, order_id, timezone('UTC', review_timestamp) AS written_at,
           max(CASE WHEN order_timestamp IS NULL THEN 0
                    WHEN (placed.customer_id = review.customer_id) IS NOT TRUE THEN 1
                    WHEN (placed.restaurant_id = review.restaurant_id) IS NOT TRUE THEN 2
                    WHEN timezone('UTC', review_timestamp) BETWEEN order_timestamp
                        AND order_timestamp + INTERVAL 168 HOUR THEN 4
                    ELSE 3 END) AS passed
    FROM reviews AS review LEFT JOIN fact_orders AS placed USING (order_id) GROUP BY ALL
)
SELECT review_id, order_id,
       ['no_order', 'wrong_customer', 'wrong_restaurant', 'bad_time', 'verified'][passed + 1] AS verdict,
       IF(order_id IS NULL, NULL, row_number()
           OVER (PARTITION BY order_id ORDER BY written_at NULLS LAST, review_id))::INTEGER AS review_no
FROM tests_passed
