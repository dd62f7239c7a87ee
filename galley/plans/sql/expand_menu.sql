WITH master AS (
    SELECT item_id, name, category, price AS base_price FROM menu_items WHERE price IS NOT NULL
    QUALIFY restaurant_id = min(restaurant_id) OVER (PARTITION BY item_id)
),
branches AS (SELECT restaurant_id, (row_number() OVER (ORDER BY restaurant_id) - 1) % 11 AS band FROM restaurants),
price_lists AS (SELECT *, unnest(range(11)) AS band FROM master)
SELECT restaurant_id, item_id, name, category, base_price, (0.95 + 0.01 * band)::DECIMAL(3, 2) AS multiplier,
       try_cast(base_price * multiplier AS DECIMAL(10, 2)) AS price
FROM branches JOIN price_lists USING (band)
