-- uses: fact_order_items
WITH RECURSIVE held AS (
    SELECT DISTINCT order_id, item_id, count(DISTINCT order_id) OVER () AS total FROM fact_order_items
),
sets AS (
    SELECT order_id, [item_id] AS ids, total FROM held
    QUALIFY count(*) OVER (PARTITION BY item_id) >= greatest(5, total / 500)
    UNION ALL
    SELECT held.order_id, list_append(ids, item_id), held.total
    FROM sets JOIN held ON held.order_id = sets.order_id AND item_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, item_id) >= greatest(5, held.total / 500)
)
SELECT array_to_string(ids, ',') AS item_ids, len(ids)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / total AS support
FROM sets GROUP BY ids, total
