-- uses: fact_order_items
WITH sales AS (
    SELECT restaurant_id, date_trunc('month', order_date)::DATE AS order_month, item_id, sum(quantity)::BIGINT AS units,
           sum(subtotal)::DECIMAL(20, 2) AS revenue
    FROM fact_order_items GROUP BY ALL
)
SELECT restaurant_id, order_month,
       (row_number() OVER (PARTITION BY restaurant_id, order_month
           ORDER BY revenue DESC, units DESC, item_id))::INTEGER AS dish_rank,
       item_id, name AS menu_name, units, revenue,
       revenue / sum(revenue) OVER (PARTITION BY restaurant_id, order_month) AS revenue_share
FROM sales LEFT JOIN menu_items USING (restaurant_id, item_id) QUALIFY dish_rank <= 5
