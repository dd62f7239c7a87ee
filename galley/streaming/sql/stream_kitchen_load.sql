-- uses: tested_lines
WITH periods AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, order_timestamp) - to_minutes(unnest([0, 10, 20])) AS period_start
    FROM tested_lines WHERE origin = 'order_events' AND is_valid
)
SELECT restaurant_id, period_start, count(*) AS line_count, sum(quantity)::BIGINT AS portions,
       sum(IF(item_category = 'Main Course', quantity, 0))::BIGINT AS main_portions
FROM periods GROUP BY ALL
