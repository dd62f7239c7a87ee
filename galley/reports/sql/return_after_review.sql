-- uses: fact_reviews, fact_orders
WITH waits AS (
    SELECT restaurant_id, sentiment,
           (SELECT min(epoch_us(order_timestamp)) FROM fact_orders AS later WHERE later.customer_id = review.customer_id
            AND order_timestamp > review_timestamp AND order_timestamp <= review_timestamp + INTERVAL 720 HOUR
           ) - epoch_us(review_timestamp) AS micros
    FROM fact_reviews AS review
    WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL
      AND review_timestamp + INTERVAL 720 HOUR <= (SELECT max(order_timestamp) FROM fact_orders)
)
SELECT restaurant_id, sentiment, count(*) AS reviews, count(micros) AS returned,
       count(micros) / count(*) AS return_rate,
       avg(micros) / 3600e6 AS mean_hours
FROM waits GROUP BY ALL
