WITH answered AS (
    SELECT reviews.*, CASE WHEN review_text IS NOT NULL THEN reply_text END AS analysis_json,
           CASE WHEN try(json_type(analysis_json)) = 'OBJECT' THEN analysis_json::JSON END AS doc,
           [CASE WHEN lower(trim(word)) IN ('true', 't', 'yes', 'y', '1') THEN true
                 WHEN lower(trim(word)) IN ('false', 'f', 'no', 'n', '0') THEN false END
            FOR word IN json_extract_string(doc,
                ['issue_delivery', 'issue_food_quality', 'issue_pricing', 'issue_portion_size'])
           ] AS flags
    FROM reviews LEFT JOIN model_replies USING (review_id)
)
SELECT review_id, order_id, customer_id, restaurant_id, rating, review_text, analysis_json,
       doc ->> 'sentiment' AS sentiment,
       flags[1] AS issue_delivery, doc ->> 'issue_delivery_reason' AS issue_delivery_reason,
       flags[2] AS issue_food_quality, doc ->> 'issue_food_quality_reason' AS issue_food_quality_reason,
       flags[3] AS issue_pricing, doc ->> 'issue_pricing_reason' AS issue_pricing_reason,
       flags[4] AS issue_portion_size, doc ->> 'issue_portion_size_reason' AS issue_portion_size_reason,
       timezone('UTC', review_timestamp) AS review_timestamp
FROM answered
