SELECT day::DATE AS backlog_date, product_type,
    count(*) AS open_orders, sum(amount)::DECIMAL(25, 2) AS open_value
FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days (day)
JOIN $dated_orders
    ON order_created_date <= day AND coalesce(order_completion_date, DATE '9999-12-31') > day
GROUP BY ALL
