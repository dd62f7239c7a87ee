-- uses: fact_order_items
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS holding
    FROM (SELECT DISTINCT order_id, item_id FROM fact_order_items)
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets, baskets / a.holding AS confidence_ab,
       baskets / b.holding AS confidence_ba,
       baskets * (SELECT count(DISTINCT order_id) FROM held) / (a.holding * b.holding) AS lift
FROM held AS a JOIN held AS b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.holding, b.holding
