-- uses: raw_orders
WITH listed AS (
    SELECT *, CASE try(json_type(items))
                  WHEN 'OBJECT' THEN [items::JSON]
                  WHEN 'ARRAY' THEN json_extract(items, '$[*]')
              END AS found
    FROM raw_orders
),
typed AS (
    SELECT * EXCLUDE (found, items) REPLACE (try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) AS total_amount),
           CASE WHEN len(list_filter(found, lambda line: json_type(line) = 'OBJECT')) = len(found)
               THEN found END AS lines,
           len(lines)::INTEGER AS item_count,
           order_timestamp::DATE AS order_date,
           hour(order_timestamp)::INTEGER AS order_hour,
           dayname(order_timestamp) AS day_of_week,
           isodow(order_timestamp) >= 6 AS is_weekend
    FROM listed
)
SELECT *, [
    {'rule': 'valid_customer_id', 'ok': customer_id IS NOT NULL},
    {'rule': 'valid_item_count', 'ok': item_count > 0},
    {'rule': 'valid_order_id', 'ok': order_id IS NOT NULL},
    {'rule': 'valid_order_status',
     'ok': order_status IN ('pending', 'confirm', 'confirmed', 'preparing', 'ready', 'delivered', 'completed')},
    {'rule': 'valid_order_timestamp', 'ok': order_timestamp IS NOT NULL},
    {'rule': 'valid_payment_method', 'ok': payment_method IN ('cash', 'card', 'wallet')},
    {'rule': 'valid_restaurant_id', 'ok': restaurant_id IS NOT NULL},
    {'rule': 'valid_total_amount', 'ok': total_amount > 0}
] AS tests, [test.rule FOR test IN tests IF test.ok IS NOT TRUE] AS failures
FROM typed
