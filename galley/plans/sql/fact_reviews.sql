-- uses: analyzed_reviews
SELECT * FROM analyzed_reviews WHERE sentiment IN ('positive', 'neutral', 'negative') AND rating > 0
