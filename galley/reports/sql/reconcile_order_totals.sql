-- uses: tested_orders, tested_lines
WITH kept AS (
    SELECT origin, locator, count(*) AS line_count, sum(subtotal) AS amount,
           count(*) FILTER (subtotal != unit_price * quantity) AS wrong
    FROM tested_lines WHERE is_valid GROUP BY ALL
)
SELECT order_id, restaurant_id, order_date, total_amount, coalesce(amount, 0)::DECIMAL(20, 2) AS line_total,
       (total_amount - line_total)::DECIMAL(20, 2) AS difference,
       (item_count - coalesce(line_count, 0))::INTEGER AS dropped_lines,
       coalesce(wrong, 0)::INTEGER AS miscalculated_lines
FROM tested_orders LEFT JOIN kept USING (origin, locator)
WHERE len(failures) = 0 AND (difference != 0 OR dropped_lines != 0 OR miscalculated_lines != 0)
