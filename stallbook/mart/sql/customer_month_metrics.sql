WITH months AS (
    SELECT customer_id, report_period,
        sum(product_price) AS spend,
        count(product_price) AS priced,
        median(lead_days) AS middle,
        list(order_status) AS statuses
    FROM $warehouse_orders
    GROUP BY ALL
)
SELECT customer_id,
    spend::DECIMAL(25, 2) AS customer_money_spend,
    round(spend * 0.1, 2)::DECIMAL(25, 2) AS platform_money,
    len(statuses) AS count_order,
    -- In whole cents, because DuckDB divides decimals as doubles.
    (sign(spend) * ((abs(spend * 200)::HUGEINT + priced) // nullif(2 * priced, 0)) * 0.01)
        ::DECIMAL(15, 2) AS avg_price_order,
    middle::DECIMAL(10, 1) AS median_time_order_completed,
    len([s FOR s IN statuses IF s = 'created']) AS count_order_created,
    len([s FOR s IN statuses IF s = 'in progress']) AS count_order_in_progress,
    len([s FOR s IN statuses IF s = 'delivery']) AS count_order_delivery,
    len([s FOR s IN statuses IF s = 'done']) AS count_order_done,
    len([s FOR s IN statuses IF s <> 'done']) AS count_order_not_done,
    report_period
FROM months
