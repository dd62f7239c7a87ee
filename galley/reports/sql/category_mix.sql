-- uses: fact_order_items
WITH sold AS (SELECT *, coalesce(lower(trim(item_category, ' ')), '') AS kind FROM fact_order_items)
SELECT restaurant_id, date_trunc('month', order_date)::DATE AS order_month,
       sum(IF(kind = 'starter', subtotal, 0))::DECIMAL(20, 2) AS starter,
       sum(IF(kind = 'main course', subtotal, 0))::DECIMAL(20, 2) AS main_course,
       sum(IF(kind = 'bread', subtotal, 0))::DECIMAL(20, 2) AS bread,
       sum(IF(kind = 'rice', subtotal, 0))::DECIMAL(20, 2) AS rice,
       sum(IF(kind = 'dessert', subtotal, 0))::DECIMAL(20, 2) AS dessert,
       sum(IF(kind = 'beverage', subtotal, 0))::DECIMAL(20, 2) AS beverage,
       sum(IF(kind IN ('starter', 'main course', 'bread', 'rice', 'dessert', 'beverage'), 0, subtotal))::DECIMAL(20, 2)
           AS other_revenue,
       sum(subtotal)::DECIMAL(20, 2) AS revenue, sum(IF(is_vegetarian, subtotal, 0)) / sum(subtotal) AS vegetarian_share
FROM sold LEFT JOIN menu_items USING (restaurant_id, item_id) GROUP BY ALL
