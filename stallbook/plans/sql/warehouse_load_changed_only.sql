WITH outcomes AS (
    SELECT 'd_craftsman' AS table_name, action, differs FROM $merged_craftsmen
    UNION ALL
    SELECT 'd_product', action, differs FROM $merged_products
    UNION ALL
    SELECT 'd_customer', action, differs FROM $merged_customers
    UNION ALL
    SELECT 'f_order', action,
        l.order_status IS DISTINCT FROM f.order_status
            OR l.order_completion_date IS DISTINCT FROM f.order_completion_date
    FROM $warehouse_load l LEFT JOIN f_order f ON f.order_id = l.stored_order_id
)
SELECT table_name,
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated' AND differs) AS changed,
    count(*) FILTER (action = 'updated' AND NOT differs) AS unchanged,
    count(*) FILTER (action = 'kept') AS unmatched
FROM (VALUES ('d_craftsman'), ('d_product'), ('d_customer'), ('f_order')) t (table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY ALL
