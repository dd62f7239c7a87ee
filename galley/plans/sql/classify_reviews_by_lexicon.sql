WITH lexicon (word, is_good, issue) AS (VALUES
    ('tasty', true, 'food_quality'), ('fresh', true, 'food_quality'), ('lovely', true, NULL), ('superb', true, NULL),
    ('generous', true, 'portion_size'), ('late', false, 'delivery'), ('spilled', false, 'delivery'),
    ('stale', false, 'food_quality'), ('burnt', false, 'food_quality'), ('bland', false, 'food_quality'),
    ('cold', false, 'food_quality'), ('overpriced', false, 'pricing'), ('expensive', false, 'pricing'),
    ('tiny', false, 'portion_size'), ('skimpy', false, 'portion_size')
),
texts AS (
    SELECT review_id, [lower(word) FOR word IN regexp_extract_all(review_text, '[A-Za-z]+')] AS words
    FROM reviews WHERE review_text IS NOT NULL
),
places AS (SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
negations AS (
    SELECT *, lag(word, 1, '')
           OVER (PARTITION BY review_id ORDER BY place) IN ('not', 'never', 'no') AS negated FROM places
),
hits AS (
    SELECT review_id, place, IF(is_good, IF(negated, -1, 1), IF(negated, 0, -1)) AS points,
           IF(is_good = negated, issue, NULL) AS issue, IF(negated, 'not ' || word, word) AS phrase
    FROM negations JOIN lexicon USING (word)
),
scored AS (
    SELECT review_id, coalesce(sum(points), 0)::INTEGER AS score,
           coalesce(arg_min(phrase, place) FILTER (issue = 'delivery'), '') AS delivery,
           coalesce(arg_min(phrase, place) FILTER (issue = 'food_quality'), '') AS food,
           coalesce(arg_min(phrase, place) FILTER (issue = 'pricing'), '') AS pricing,
           coalesce(arg_min(phrase, place) FILTER (issue = 'portion_size'), '') AS portions
    FROM texts LEFT JOIN hits USING (review_id) GROUP BY review_id
)
SELECT review_id, score,
       CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS sentiment,
       delivery != '' AS issue_delivery, delivery AS issue_delivery_reason,
       food != '' AS issue_food_quality, food AS issue_food_quality_reason,
       pricing != '' AS issue_pricing, pricing AS issue_pricing_reason,
       portions != '' AS issue_portion_size, portions AS issue_portion_size_reason
FROM scored
