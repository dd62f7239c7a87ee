-- uses: analyzed_reviews
WITH unusable AS (
    SELECT review_id, analysis_json, regexp_extract(analysis_json, '(?s)\{.*\}') AS core,
           CASE WHEN try(json_type(core)) = 'OBJECT' THEN core::JSON END AS doc,
           lower(trim(doc ->> 'sentiment')) AS folded,
           coalesce(folded IN ('positive', 'neutral', 'negative'), false) AS salvaged,
           [CASE WHEN NOT salvaged THEN NULL
                 WHEN lower(trim(word)) IN ('true', 't', 'yes', 'y', '1') THEN true
                 WHEN lower(trim(word)) IN ('false', 'f', 'no', 'n', '0') THEN false END
            FOR word IN json_extract_string(doc,
                ['issue_delivery', 'issue_food_quality', 'issue_pricing', 'issue_portion_size'])
           ] AS flags
    FROM analyzed_reviews
    WHERE review_text IS NOT NULL AND (sentiment IN ('positive', 'neutral', 'negative')) IS NOT TRUE
)
SELECT review_id,
       CASE WHEN analysis_json IS NULL THEN 'no_reply'
            WHEN doc IS NULL THEN 'broken_json'
            WHEN NOT salvaged THEN 'unknown_sentiment'
            WHEN try(json_type(analysis_json)) IS DISTINCT FROM 'OBJECT' THEN 'wrapped'
            ELSE 'misspelled_sentiment' END AS fault,
       salvaged, CASE WHEN salvaged THEN folded END AS sentiment,
       flags[1] AS issue_delivery, flags[2] AS issue_food_quality, flags[3] AS issue_pricing,
       flags[4] AS issue_portion_size
FROM unusable
