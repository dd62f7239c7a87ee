SELECT restaurant_id, count(*)::INTEGER AS item_count,
       list(struct_pack(item_id, name, category, price, ingredients, is_vegetarian, spice_level)
           ORDER BY item_id) AS menu
FROM menu_items GROUP BY restaurant_id
