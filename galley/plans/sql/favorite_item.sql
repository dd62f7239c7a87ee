-- uses: fact_orders, fact_order_items
SELECT customer_id, item_name AS favorite_item
FROM fact_orders JOIN fact_order_items USING (order_id) GROUP BY customer_id, item_name
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, item_name NULLS LAST) = 1
