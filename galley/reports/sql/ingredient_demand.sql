-- uses: fact_order_items
WITH recipes AS (
    SELECT DISTINCT restaurant_id, item_id,
           lower(trim(unnest(string_split(ingredients, ',')), ' ')) AS ingredient FROM menu_items
)
SELECT restaurant_id, date_trunc('week', order_date)::DATE AS week_start, ingredient, sum(quantity)::BIGINT AS portions,
       count(DISTINCT item_id) AS dishes
FROM fact_order_items JOIN recipes USING (restaurant_id, item_id) WHERE ingredient != '' GROUP BY ALL
