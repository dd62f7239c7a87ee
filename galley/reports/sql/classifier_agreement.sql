-- uses: fact_reviews, classify_reviews_by_lexicon
WITH verdicts AS (
    SELECT 'model' AS source, review_id, rating, COLUMNS('^(sentiment|issue_.*[^n])$')::VARCHAR FROM fact_reviews
    UNION ALL
    SELECT 'lexicon', review_id, NULL, COLUMNS('^(sentiment|issue_.*[^n])$')::VARCHAR
    FROM classify_reviews_by_lexicon
),
aspects AS (
    SELECT * FROM verdicts UNPIVOT INCLUDE NULLS (
        verdict FOR aspect IN (sentiment, issue_delivery, issue_food_quality, issue_pricing, issue_portion_size))
),
cells AS (
    SELECT aspect, model.rating, coalesce(model.verdict, 'unknown') AS model_value, words.verdict AS lexicon_value,
           count(*) AS reviews
    FROM aspects AS model JOIN aspects AS words USING (review_id, aspect)
    WHERE model.source = 'model' AND words.source = 'lexicon' GROUP BY ALL
)
SELECT *, reviews / sum(reviews) OVER (PARTITION BY aspect, rating) AS share FROM cells
