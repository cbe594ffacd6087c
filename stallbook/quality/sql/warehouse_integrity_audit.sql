WITH members (table_name, id, first_id, used) AS (
    SELECT 'd_craftsman', craftsman_id, craftsman,
        craftsman_id IN (SELECT craftsman_id FROM f_order)
    FROM d_craftsman NATURAL LEFT JOIN $craftsman_ids
    UNION ALL
    SELECT 'd_product', product_id, product, product_id IN (SELECT product_id FROM f_order)
    FROM d_product NATURAL LEFT JOIN $product_ids
    UNION ALL
    SELECT 'd_customer', customer_id, customer, customer_id IN (SELECT customer_id FROM f_order)
    FROM d_customer NATURAL LEFT JOIN $customer_ids
), member_counts AS (
    SELECT table_name,
        count(id) AS total_rows,
        count(id) FILTER (first_id IS NULL) AS incomplete_key,
        count(id) FILTER (first_id < id) AS repeated_key,
        count(id) FILTER (NOT used) AS unused
    FROM (VALUES ('d_craftsman'), ('d_product'), ('d_customer')) t (table_name)
    LEFT JOIN members USING (table_name)
    GROUP BY ALL
), facts AS (
    SELECT *,
        min(order_id) OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date)
            AS first_id
    FROM f_order
), fact_counts AS (
    SELECT 'f_order' AS table_name,
        count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM $warehouse_orders) AS orphan,
        count(*) - count(order_created_date) AS undated,
        count(order_created_date) FILTER (first_id < order_id) AS repeated_key,
        count(*) - count(*) FILTER (order_status IN ('created', 'in progress', 'delivery', 'done'))
            AS unknown_status,
        count(*) FILTER (order_status = 'done' AND order_completion_date IS NULL)
            AS done_without_date,
        count(*) FILTER (order_completion_date < order_created_date) AS completed_before_created
    FROM facts
)
SELECT table_name, rule, bad_rows, total_rows
FROM (FROM member_counts UNION ALL BY NAME FROM fact_counts)
UNPIVOT (bad_rows FOR rule IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
