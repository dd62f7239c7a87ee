WITH images AS (
    SELECT *, split_part(operation, '_', 1) AS kind, operation IN ('update_before', 'delete') AS is_past,
           to_json([name, email, phone, city, join_date::VARCHAR])::VARCHAR AS image
    FROM customer_changes WHERE operation IN ('insert', 'update_before', 'update_after', 'delete')
),
steps AS (
    SELECT customer_id, log_position, sequence_no, kind, timezone('UTC', min(committed_at))::DATE AS commit_date,
           arg_max(image, capture_instance) FILTER (is_past) AS old_image,
           arg_max(image, capture_instance) FILTER (NOT is_past) AS new_image,
           count(*) - count(DISTINCT is_past) AS extra
    FROM images GROUP BY customer_id, log_position, sequence_no, kind
),
snapshot AS (
    SELECT customer_id, to_json([name, email, phone, city, join_date::VARCHAR])::VARCHAR AS image FROM customers
),
replayed AS (
    SELECT *, coalesce(lag(if(kind = 'delete', 'absent', new_image) IGNORE NULLS) OVER in_order, image, 'absent') AS met
    FROM steps LEFT JOIN snapshot USING (customer_id)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY log_position, sequence_no, kind)
)
SELECT commit_date, kind AS operation,
       CASE WHEN kind = 'insert' THEN if(met = 'absent', 'consistent', 'row_exists')
            WHEN met = 'absent' THEN 'row_missing'
            WHEN kind = 'update' AND (old_image IS NULL OR new_image IS NULL) THEN 'half_update'
            WHEN old_image != met THEN 'stale_image'
            WHEN old_image = new_image THEN 'no_effect'
            ELSE 'consistent' END AS finding,
       count(*) AS changes, sum(extra)::BIGINT AS extra_deliveries
FROM replayed GROUP BY ALL
