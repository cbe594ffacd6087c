WITH extracts AS (
    SELECT 's1_orders' AS table_name, * FROM s1_orders
    UNION ALL BY NAME SELECT 's2_orders' AS table_name, * FROM s2_orders
    UNION ALL BY NAME SELECT 's2_products' AS table_name, * FROM s2_products
    UNION ALL BY NAME SELECT 's3_orders' AS table_name, * FROM s3_orders
    UNION ALL BY NAME SELECT 's3_craftsmen' AS table_name, * FROM s3_craftsmen
    UNION ALL BY NAME SELECT 's3_customers' AS table_name, * FROM s3_customers
    UNION ALL BY NAME SELECT 's4_orders' AS table_name, * FROM s4_orders
    UNION ALL BY NAME SELECT 's4_customers' AS table_name, * FROM s4_customers
), cells AS (
    SELECT *, true AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM extracts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
), declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE regexp_matches(table_name, '^s[1-4]_') AND table_name != 's1_status_log'
)
SELECT table_name, column_name,
    count(present) AS total_rows,
    count(present) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values,
    if(is_text, count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_rows,
    if(is_text, count(*) FILTER (value = ''), NULL) AS empty_rows,
    if(is_text, max(length(value)), NULL)::INT AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
