WITH resolved AS $resolved_source_rows, pairs (source, dimension, source_id, warehouse_id) AS (
    SELECT source, 'craftsman', craftsman_id, craftsman FROM resolved
    UNION ALL
    SELECT source, 'product', product_id, product FROM resolved
    UNION ALL
    SELECT source, 'customer', customer_id, customer FROM resolved
)
SELECT *, count(warehouse_id) OVER (PARTITION BY source, dimension, source_id) > 1 AS ambiguous
FROM (SELECT *, count(*) AS feed_rows FROM pairs WHERE source_id IS NOT NULL GROUP BY ALL)
