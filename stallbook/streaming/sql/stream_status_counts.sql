WITH current_rows AS (
    SELECT DISTINCT ON (order_id) *
    FROM s3_orders
    WHERE order_id IS NOT NULL
    ORDER BY order_id,
        list_position(['created', 'in progress', 'delivery', 'done'], order_status) DESC NULLS LAST,
        order_status IS NULL,
        order_created_date DESC NULLS LAST
)
SELECT strftime(order_created_date, '%Y-%m') AS report_period,
    count(*) AS count_order,
    count(*) FILTER (order_status = 'created') AS count_order_created,
    count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
    count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(order_status) - count_order_done AS count_order_not_done
FROM current_rows
GROUP BY report_period
