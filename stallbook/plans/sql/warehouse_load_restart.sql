WITH loaded AS (
    SELECT 'd_craftsman' AS table_name, 1 AS first_run, action, load_dttm FROM $merged_craftsmen
    UNION ALL
    SELECT 'd_product', 1, action, load_dttm FROM $merged_products
    UNION ALL
    SELECT 'd_customer', 1, action, load_dttm FROM $merged_customers
    UNION ALL
    SELECT 'f_order', 2, action, load_dttm FROM $warehouse_load
), states AS (
    SELECT *, unnest(range(first_run, 4)) AS run FROM loaded
    UNION ALL
    SELECT 'f_order', 1, 'kept', load_dttm, 1 FROM f_order
), runs AS (
    SELECT unnest([1, 2, 3]) AS run, table_name
    FROM (VALUES ('d_craftsman'), ('d_product'), ('d_customer'), ('f_order')) t (table_name)
)
SELECT r.run, table_name,
    count(action) AS total_rows,
    count(*) FILTER (action = 'inserted' AND r.run = first_run) AS new_rows,
    count(*) FILTER (load_dttm = TIMESTAMP '2025-02-01 03:00:00') AS stamped_rows
FROM runs r LEFT JOIN states USING (run, table_name)
GROUP BY ALL
