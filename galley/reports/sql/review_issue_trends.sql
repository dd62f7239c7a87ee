-- uses: fact_reviews
WITH monthly AS (
    SELECT restaurant_id, date_trunc('month', review_timestamp)::DATE AS review_month, count(*) AS reviews,
           count(*) FILTER (issue_delivery) AS delivery_issues,
           count(*) FILTER (issue_food_quality) AS food_quality_issues,
           count(*) FILTER (issue_pricing) AS pricing_issues,
           count(*) FILTER (issue_portion_size) AS portion_size_issues,
           count(*) FILTER (issue_delivery OR issue_food_quality OR issue_pricing OR issue_portion_size) / count(*)
               AS complaint_rate
    FROM fact_reviews WHERE restaurant_id IS NOT NULL AND review_timestamp IS NOT NULL GROUP BY ALL
)
SELECT *,
       (SELECT complaint_rate FROM monthly AS earlier WHERE earlier.restaurant_id = this.restaurant_id
        AND earlier.review_month = this.review_month - INTERVAL 1 MONTH) AS previous_rate,
       CASE greatest(delivery_issues, food_quality_issues, pricing_issues, portion_size_issues)
            WHEN 0 THEN NULL WHEN delivery_issues THEN 'delivery' WHEN food_quality_issues THEN 'food_quality'
            WHEN pricing_issues THEN 'pricing' ELSE 'portion_size' END AS top_issue
FROM monthly AS this
