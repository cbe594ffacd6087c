WITH raw (source, raw_rows) AS (
    SELECT 1, count(*) FROM s1_orders
    UNION ALL SELECT 2, count(*) FROM s2_orders
    UNION ALL SELECT 3, count(*) FROM s3_orders
    UNION ALL SELECT 4, count(*) FROM s4_orders
)
SELECT r.source, raw_rows,
    (SELECT count(*) FROM $feed_orphan_orders o WHERE o.source = r.source) AS orphan_rows,
    (SELECT count(*) FROM $source_rows j WHERE j.source = r.source) AS joined_rows,
    count(null_columns) AS distinct_rows,
    count(*) FILTER (null_columns <> '') AS rejected_rows,
    count(DISTINCT (
        craftsman_name, craftsman_email, product_name, product_description, product_price,
        customer_name, customer_email, order_created_date
    )) FILTER (null_columns = '') AS fact_keys
FROM raw r LEFT JOIN $checked_source_rows c ON c.source = r.source
GROUP BY r.source, raw_rows
