WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_created_date) AS month FROM $dated_orders
), flows AS (
    SELECT month, now, before, first_month
    FROM (SELECT *, true AS now FROM active)
    FULL JOIN (SELECT customer_id, month + INTERVAL 1 MONTH AS month, true AS before FROM active)
        USING (customer_id, month)
    JOIN (SELECT customer_id, min(month) AS first_month FROM active GROUP BY ALL)
        USING (customer_id)
)
SELECT strftime(month, '%Y-%m') AS report_period,
    count(*) FILTER (month = first_month) AS new_customers,
    count(*) FILTER (now AND before) AS retained_customers,
    count(*) FILTER (before IS NULL AND month > first_month) AS returning_customers,
    count(*) FILTER (now IS NULL) AS lapsed_customers
FROM flows
GROUP BY ALL
