-- uses: fact_orders
WITH labelled AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, payment_method AS paid_by, total_amount,
           CASE WHEN order_type IN ('dine_in', 'dine-in') THEN 'dine_in'
                WHEN order_type IN ('takeaway', 'delivery') THEN order_type ELSE 'other' END AS kind
    FROM fact_orders
)
SELECT order_month, coalesce(kind, 'all') AS channel, coalesce(paid_by, 'all') AS payment_method,
       count(*) AS order_rows,
       sum(total_amount)::DECIMAL(20, 2) AS revenue,
       list(total_amount ORDER BY total_amount)[(count(*) + 1) // 2] AS median_amount
FROM labelled GROUP BY order_month, CUBE (kind, paid_by)
