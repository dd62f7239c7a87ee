WITH states AS (
    SELECT customer_id, timezone('UTC', committed_at) AS since, operation != 'delete' AS present,
           IF(present, city, NULL) AS city
    FROM customer_changes WHERE operation IN ('insert', 'update_after', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, committed_at
        ORDER BY (log_position, sequence_no, capture_instance, operation) DESC) = 1
    UNION ALL SELECT customer_id, NULL, true, city FROM customers
),
moves AS (
    SELECT * FROM states WINDOW life AS (PARTITION BY customer_id ORDER BY since NULLS FIRST)
    QUALIFY present != lag(present, 1, false) OVER life OR city IS DISTINCT FROM lag(city) OVER life
),
periods AS (SELECT *, lead(since) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST) AS valid_to FROM moves)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST))::INTEGER AS version,
       city, since AS valid_from, valid_to
FROM periods WHERE present
