-- uses: tested_orders
WITH spending AS (
    SELECT customer_id, sum(total_amount) FILTER (origin = 'historical_orders') AS earlier,
           sum(total_amount) AS overall,
           [CASE WHEN spend >= 5000 THEN 'Platinum' WHEN spend >= 2000 THEN 'Gold' WHEN spend >= 1000 THEN 'Silver'
                 WHEN spend > 0 THEN 'Bronze' END FOR spend IN [earlier, overall]] AS tiers
    FROM tested_orders WHERE len(failures) = 0 GROUP BY customer_id HAVING bool_or(origin = 'order_events')
)
SELECT customer_id, coalesce(earlier, 0)::DECIMAL(20, 2) AS history_spend, overall::DECIMAL(20, 2) AS lifetime_spend,
       tiers[1] AS history_tier, tiers[2] AS loyalty_tier,
       loyalty_tier != 'Bronze' AND loyalty_tier IS DISTINCT FROM history_tier AS upgraded,
       upgraded AND loyalty_tier = 'Platinum' AS new_vip
FROM spending
