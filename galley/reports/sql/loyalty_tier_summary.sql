-- uses: customer_order_stats
WITH tiers AS (
    SELECT coalesce(nullif(lower(trim(city, ' ')), ''), 'unknown') AS city,
           coalesce(loyalty_tier, 'None') AS loyalty_tier,
           count(*) AS customers, coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
           coalesce(sum(lifetime_spend), 0)::DECIMAL(20, 2) AS spend
    FROM customers LEFT JOIN customer_order_stats USING (customer_id) GROUP BY 1, 2
)
SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY city), 0) AS city_spend_share FROM tiers
