SELECT customer_id, 'insert' AS operation, * EXCLUDE (customer_id), NULL AS changed_columns
FROM customers ANTI JOIN customers_prior USING (customer_id)
UNION ALL
SELECT customer_id, 'delete', * EXCLUDE (customer_id), NULL FROM customers_prior ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT customer_id, 'update', later.* EXCLUDE (customer_id), concat_ws(',',
           CASE WHEN later.name IS DISTINCT FROM earlier.name THEN 'name' END,
           CASE WHEN later.email IS DISTINCT FROM earlier.email THEN 'email' END,
           CASE WHEN later.phone IS DISTINCT FROM earlier.phone THEN 'phone' END,
           CASE WHEN later.city IS DISTINCT FROM earlier.city THEN 'city' END,
           CASE WHEN later.join_date IS DISTINCT FROM earlier.join_date THEN 'join_date' END) AS altered
FROM customers AS later JOIN customers_prior AS earlier USING (customer_id) WHERE altered != ''
