-- uses: fact_orders
WITH daily AS (SELECT restaurant_id, order_date, sum(total_amount) AS sold FROM fact_orders GROUP BY ALL),
calendar AS (
    SELECT restaurant_id, unnest(generate_series(min(order_date) - 28, (SELECT max(order_date) FROM daily),
        INTERVAL 1 DAY))::DATE AS order_date
    FROM daily GROUP BY restaurant_id
),
compared AS (
    SELECT restaurant_id, order_date, coalesce(sold, 0)::DECIMAL(20, 2) AS revenue,
           avg(revenue) OVER past AS baseline, stddev_pop(revenue) OVER past AS deviation
    FROM calendar LEFT JOIN daily USING (restaurant_id, order_date)
    WINDOW past AS (PARTITION BY restaurant_id ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(sold) OVER past >= 7
)
SELECT *, CASE WHEN revenue > baseline + 3 * deviation THEN 'high' WHEN revenue < baseline - 3 * deviation THEN 'low'
               ELSE 'normal' END AS flag
FROM compared
