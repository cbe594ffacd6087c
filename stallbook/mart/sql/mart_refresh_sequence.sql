WITH RECURSIVE days (run, run_date) AS (
    VALUES (1, DATE '2024-10-01'), (2, DATE '2024-12-01'), (3, DATE '2025-02-01')
), seen AS (
    SELECT *, greatest(load_dttm, member_load_dttm) AS changed_at
    FROM days JOIN $warehouse_orders ON greatest(load_dttm, member_load_dttm) <= run_date
), runs AS (
    SELECT 0 AS run, 0::BIGINT AS delta_orders, 0::BIGINT AS delta_customers,
        NULL::DATE AS logged_date, DATE '1900-01-01' AS mark
    UNION ALL
    SELECT d.run, count(order_id), count(DISTINCT customer_id),
        coalesce(max(member_load_dttm)::DATE, d.run_date),
        greatest(mark, coalesce(max(member_load_dttm)::DATE, d.run_date))
    FROM runs r
    JOIN days d ON d.run = r.run + 1
    LEFT JOIN seen s ON s.run = d.run AND changed_at > mark
    GROUP BY d.run, d.run_date, mark
), marts AS (
    SELECT run, count(*) AS orders, sum(product_price) AS spend
    FROM seen
    WHERE customer_name IS NOT NULL AND customer_address IS NOT NULL
        AND customer_birthday IS NOT NULL AND customer_email IS NOT NULL
    GROUP BY run, customer_id, report_period
    QUALIFY sum(count(product_type)) OVER (PARTITION BY run, customer_id) > 0
        AND length(report_period) = 7 AND abs(spend) <= 9999999999999.99
)
SELECT run_date, delta_orders, delta_customers, logged_date,
    count(orders) AS mart_rows,
    coalesce(sum(orders), 0)::BIGINT AS total_orders,
    coalesce(sum(spend), 0)::DECIMAL(25, 2) AS total_spend
FROM days JOIN runs USING (run) LEFT JOIN marts USING (run)
GROUP BY ALL
