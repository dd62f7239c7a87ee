-- uses: fact_orders
WITH running AS (
    SELECT customer_id, order_timestamp, sum(total_amount) OVER so_far AS spend, count(*) OVER so_far AS order_rows
    FROM fact_orders WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_timestamp)
)
SELECT customer_id, loyalty_tier, min(order_timestamp) AS reached_at, min(spend)::DECIMAL(20, 2) AS spend,
       min(order_rows) AS order_rows
FROM running JOIN (VALUES ('Silver', 1000), ('Gold', 2000), ('Platinum', 5000)) AS tiers (loyalty_tier, bound)
    ON spend >= bound
GROUP BY customer_id, loyalty_tier
