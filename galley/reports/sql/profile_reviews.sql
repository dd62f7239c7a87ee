SELECT grouping(rating) = 1 AS is_total, rating, count(*) AS review_count,
       timezone('UTC', min(review_timestamp)) AS first_review, timezone('UTC', max(review_timestamp)) AS last_review
FROM reviews GROUP BY ROLLUP (rating)
