-- uses: tested_lines
SELECT order_id, item_id, restaurant_id, order_timestamp, order_date, item_name, item_category, quantity, unit_price,
       subtotal
FROM tested_lines WHERE is_valid
