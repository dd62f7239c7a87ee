WITH texts AS (SELECT *, try(decode(message_value)) AS text FROM order_events),
objects AS (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc FROM texts)
SELECT partition_id, message_offset, timezone('UTC', enqueued_at) AS enqueued_at, message_value, text, doc,
       doc ->> 'order_id' AS order_id,
       CASE WHEN regexp_matches(doc ->> 'timestamp', 'T.*[Z+-]')
            THEN timezone('UTC', try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ))
            ELSE try_cast(doc ->> 'timestamp' AS TIMESTAMP) END AS order_timestamp,
       doc ->> 'restaurant_id' AS restaurant_id,
       doc ->> 'customer_id' AS customer_id,
       doc ->> 'order_type' AS order_type,
       doc ->> 'items' AS items,
       CASE WHEN json_type(doc, '$.total_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> 'total_amount')::DOUBLE END AS total_amount,
       doc ->> 'payment_method' AS payment_method,
       doc ->> 'order_status' AS order_status
FROM objects
