-- uses: fact_orders
SELECT customer_id, name AS restaurant_name
FROM fact_orders JOIN restaurants USING (restaurant_id) GROUP BY customer_id, name
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, name NULLS LAST) = 1
