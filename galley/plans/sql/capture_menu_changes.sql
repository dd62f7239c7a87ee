WITH pairs AS (
    SELECT restaurant_id, item_id, old, new,
           CASE WHEN old.item_id IS NULL THEN 'insert' WHEN new.item_id IS NULL THEN 'delete'
               ELSE 'update' END AS operation,
           CASE WHEN operation = 'delete' THEN old ELSE new END AS image,
           concat_ws(',',
               CASE WHEN old.name IS DISTINCT FROM new.name THEN 'name' END,
               CASE WHEN old.category IS DISTINCT FROM new.category THEN 'category' END,
               CASE WHEN old.price IS DISTINCT FROM new.price THEN 'price' END,
               CASE WHEN old.ingredients IS DISTINCT FROM new.ingredients THEN 'ingredients' END,
               CASE WHEN old.is_vegetarian IS DISTINCT FROM new.is_vegetarian THEN 'is_vegetarian' END,
               CASE WHEN old.spice_level IS DISTINCT FROM new.spice_level THEN 'spice_level' END) AS altered
    FROM menu_items_prior AS old FULL JOIN menu_items AS new USING (restaurant_id, item_id)
)
SELECT restaurant_id, item_id, operation, image.name, image.category, image.price, image.ingredients,
       image.is_vegetarian,
       image.spice_level, CASE WHEN operation = 'update' THEN altered END AS changed_columns
FROM pairs WHERE operation != 'update' OR altered != ''
