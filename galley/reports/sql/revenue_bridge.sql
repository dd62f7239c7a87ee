-- uses: tested_orders
WITH ranked AS (
    SELECT order_date, total_amount, len(failures) = 0 AS is_valid,
           row_number() OVER (PARTITION BY order_date, order_id, is_valid ORDER BY total_amount DESC) = 1 AS is_first
    FROM tested_orders
)
SELECT order_date, count(*) AS received_rows, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS received_amount,
       count(*) FILTER (NOT is_valid) AS rejected_rows,
       coalesce(sum(total_amount) FILTER (NOT is_valid), 0)::DECIMAL(20, 2) AS rejected_amount,
       coalesce(sum(total_amount) FILTER (is_valid), 0)::DECIMAL(20, 2) AS reported_revenue,
       count(*) FILTER (is_valid AND NOT is_first) AS repeated_rows,
       coalesce(sum(total_amount) FILTER (is_valid AND NOT is_first), 0)::DECIMAL(20, 2) AS repeated_amount,
       coalesce(sum(total_amount) FILTER (is_valid AND is_first), 0)::DECIMAL(20, 2) AS net_revenue
FROM ranked GROUP BY order_date
