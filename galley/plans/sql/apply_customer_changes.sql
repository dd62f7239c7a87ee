WITH last_changes AS (
    SELECT * FROM customer_changes WHERE operation IN ('insert', 'update_after', 'delete')
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY (log_position, sequence_no, capture_instance, operation) DESC) = 1
)
SELECT customer_id, name, email, phone, city, join_date, log_position FROM last_changes WHERE operation != 'delete'
UNION ALL SELECT *, NULL FROM customers ANTI JOIN last_changes USING (customer_id)
