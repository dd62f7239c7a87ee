-- uses: fact_reviews
SELECT restaurant_id, name AS restaurant_name, city, count(review_id) AS total_reviews,
       coalesce((200 * sum(rating) + count(*)) // (2 * count(*)) / 100, 0) AS avg_rating,
       count(*) FILTER (rating = 5) AS rating_5_count, count(*) FILTER (rating = 4) AS rating_4_count,
       count(*) FILTER (rating = 3) AS rating_3_count, count(*) FILTER (rating = 2) AS rating_2_count,
       count(*) FILTER (rating = 1) AS rating_1_count,
       count(*) FILTER (sentiment = 'positive') AS sentiment_positive_count,
       count(*) FILTER (sentiment = 'negative') AS sentiment_negative_count,
       count(*) FILTER (sentiment = 'neutral') AS sentiment_neutral_count
FROM restaurants LEFT JOIN fact_reviews USING (restaurant_id) GROUP BY restaurant_id, name, city
