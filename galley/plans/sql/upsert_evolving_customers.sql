WITH latest AS (
    SELECT customer_id, name, email, phone, city, join_date, contact_channel FROM customer_changes
    WHERE capture_instance = 2 AND operation IN ('insert', 'update_after')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY (log_position, sequence_no, operation) DESC) = 1
)
SELECT * FROM latest UNION ALL SELECT *, NULL FROM customers ANTI JOIN latest USING (customer_id)
