-- uses: tested_orders, tested_lines
WITH sums AS (
    SELECT origin, locator,
           CASE WHEN bool_and(is_valid) THEN try_cast(sum(subtotal) AS DECIMAL(10, 2)) END AS line_total
    FROM tested_lines GROUP BY ALL
),
repaired AS (
    SELECT * REPLACE (lower(trim(payment_method)) AS payment_method, lower(trim(order_status)) AS order_status,
                      coalesce(total_amount, line_total) AS total_amount)
    FROM tested_orders LEFT JOIN sums USING (origin, locator) WHERE len(failures) > 0
)
SELECT order_id, order_timestamp, order_date, order_hour, day_of_week, is_weekend, restaurant_id, customer_id,
       order_type, item_count, total_amount, payment_method, order_status,
       array_to_string(failures, ',') AS repaired_rules
FROM repaired
WHERE list_has_all(['valid_order_status', 'valid_payment_method', 'valid_total_amount'], failures)
  AND order_status IN ('pending', 'confirm', 'confirmed', 'preparing', 'ready', 'delivered', 'completed')
  AND payment_method IN ('cash', 'card', 'wallet') AND total_amount > 0
