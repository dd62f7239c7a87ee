-- uses: customer_order_stats
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM customers WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') FROM customers
    WHERE regexp_matches(phone, '[1-9]')
),
reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT reachable.customer_id, there.customer_id
    FROM reachable JOIN contacts AS here ON here.customer_id = other_id JOIN contacts AS there USING (contact)
),
members AS (SELECT customer_id, min(other_id) AS group_id FROM reachable GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(lifetime_spend) OVER (PARTITION BY group_id), 0)::DECIMAL(20, 2) AS group_spend
FROM members LEFT JOIN customer_order_stats USING (customer_id)
