-- uses: decoded_messages
WITH marked AS (
    SELECT *, message_offset - lag(message_offset)
        OVER (PARTITION BY partition_id ORDER BY message_offset) - 1 AS skipped,
           row_number() OVER (PARTITION BY message_value ORDER BY enqueued_at, partition_id, message_offset) AS sending
    FROM decoded_messages
)
SELECT partition_id, enqueued_at::DATE AS arrival_date, count(*) AS messages,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (doc IS NULL) AS undecodable, count(message_value) FILTER (sending > 1) AS resent,
       count(*) FILTER (enqueued_at > order_timestamp + INTERVAL 1 HOUR) AS late
FROM marked GROUP BY ALL
