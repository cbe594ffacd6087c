SELECT customer_id, customer_name, report_period, month_no,
    count(*) AS orders, sum(amount)::DECIMAL(25, 2) AS spend
FROM $dated_orders
GROUP BY ALL
