SELECT row_number() OVER (ORDER BY order_timestamp NULLS LAST, order_id) AS record_no, nullif(order_id, '') AS order_id,
       timezone('UTC', order_timestamp) AS order_timestamp,
       nullif(COLUMNS(['restaurant_id', 'customer_id', 'order_type', 'items']), ''), total_amount,
       nullif(COLUMNS(['payment_method', 'order_status']), '')
FROM historical_orders
