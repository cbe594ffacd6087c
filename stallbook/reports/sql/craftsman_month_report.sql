WITH sold AS (
    SELECT *,
        count(product_type) OVER (PARTITION BY craftsman_id, report_period, product_type) AS of_type
    FROM $dated_orders
)
SELECT craftsman_id, report_period, craftsman_name,
    (sum(amount) - round(sum(amount) * 0.1, 2))::DECIMAL(25, 2) AS craftsman_money,
    round(sum(amount) * 0.1, 2)::DECIMAL(25, 2) AS platform_money,
    count(*) AS count_order,
    count(DISTINCT customer_id) AS customers,
    median(lead_days)::DECIMAL(10, 1) AS median_time_order_completed,
    first(product_type ORDER BY of_type DESC, product_type) AS top_product_category,
    count(*) FILTER (order_status = 'created') AS count_order_created,
    count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
    count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(order_status) - count_order_done AS count_order_not_done
FROM sold
GROUP BY craftsman_id, report_period, craftsman_name
