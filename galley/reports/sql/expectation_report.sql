-- uses: tested_orders, tested_lines, analyzed_reviews
WITH outcomes AS (
    SELECT 'fact_orders' AS dataset, unnest(tests) AS test FROM tested_orders
    UNION ALL SELECT 'fact_order_items', unnest(tests) FROM tested_lines
    UNION ALL SELECT 'fact_reviews', unnest([
        {'rule': 'valid_sentiment', 'ok': sentiment IN ('positive', 'neutral', 'negative')},
        {'rule': 'valid_rating', 'ok': rating > 0}
    ]) FROM analyzed_reviews
)
SELECT dataset, test.rule, count(*) FILTER (test.ok) AS passed, count(*) FILTER (test.ok IS NOT TRUE) AS failed
FROM outcomes GROUP BY ALL
