-- uses: fact_reviews, fact_order_items
SELECT item_id, count(*) AS reviews, avg(rating) AS avg_rating,
       count(*) FILTER (sentiment = 'negative') AS negative_reviews,
       count(*) FILTER (issue_food_quality) AS food_quality_issues
FROM fact_reviews JOIN (SELECT DISTINCT order_id, item_id FROM fact_order_items) USING (order_id) GROUP BY item_id
