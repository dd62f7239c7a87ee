-- uses: customer_order_stats
SELECT customer_id, (max(last_order_date) OVER () - last_order_date)::INTEGER AS recency_days,
       total_orders AS frequency, lifetime_spend AS spend,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY lifetime_spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM customer_order_stats
