WITH changes AS (SELECT DISTINCT * REPLACE (timezone('UTC', committed_at) AS committed_at) FROM customer_changes),
old_log AS (SELECT * EXCLUDE (capture_instance, contact_channel) FROM changes WHERE capture_instance = 1),
new_log AS (SELECT * EXCLUDE (capture_instance) FROM changes WHERE capture_instance = 2)
SELECT *, false AS copied FROM new_log
UNION ALL
SELECT *, NULL, true FROM old_log ANTI JOIN new_log USING (log_position, sequence_no, operation)
WHERE log_position > (SELECT coalesce(max(log_position), 0) FROM old_log WHERE committed_at < TIMESTAMP '2026-04-19')
