-- uses: fact_orders
WITH members AS (
    SELECT customer_id, date_trunc('month', join_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM members JOIN fact_orders USING (customer_id) WHERE order_date >= cohort_month GROUP BY 1, 2, 3
