-- uses: decoded_messages
WITH fields AS (
    SELECT enqueued_at, field.key AS field_name, field.type AS kind FROM decoded_messages, json_each(doc) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY partition_id, message_offset, field.key)
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
           ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(enqueued_at) AS first_seen, max(enqueued_at) AS last_seen,
       field_name IN ('order_id', 'timestamp', 'restaurant_id', 'customer_id', 'order_type', 'items', 'total_amount',
                      'payment_method', 'order_status') AS declared
FROM fields GROUP BY ALL
