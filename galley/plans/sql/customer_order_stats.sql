-- uses: fact_orders
SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(total_amount)::DECIMAL(20, 2) AS lifetime_spend,
       (((lifetime_spend * 2000000)::HUGEINT + count(*)) // (2 * count(*)) * 0.000001)::DECIMAL(10, 2)
           AS avg_order_value,
       max(order_date) AS last_order_date,
       CASE WHEN lifetime_spend < 1000 THEN 'Bronze' WHEN lifetime_spend < 2000 THEN 'Silver'
            WHEN lifetime_spend < 5000 THEN 'Gold' ELSE 'Platinum' END AS loyalty_tier
FROM fact_orders GROUP BY customer_id
