-- uses: tested_orders
SELECT origin, locator, order_id, array_to_string(failures, ',') AS failed_rules, len(failures)::INTEGER AS failed_count
FROM tested_orders WHERE len(failures) > 0
