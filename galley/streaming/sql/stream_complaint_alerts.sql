-- uses: fact_reviews
SELECT restaurant_id, date_trunc('week', review_timestamp)::DATE AS week_start, count(*) AS reviews,
       count(*) FILTER (
           sentiment = 'negative' OR issue_delivery OR issue_food_quality OR issue_pricing OR issue_portion_size
       ) AS complaints,
       complaints >= 3 AND 2 * complaints >= count(*) AS alert
FROM fact_reviews WHERE restaurant_id IS NOT NULL AND review_timestamp IS NOT NULL GROUP BY 1, 2
