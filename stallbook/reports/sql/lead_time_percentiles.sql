SELECT report_period, product_type,
    count(*) AS orders,
    count(lead_days) AS completed_orders,
    quantile_cont(lead_days, 0.5)::DECIMAL(12, 2) AS p50_days,
    quantile_cont(lead_days, 0.9)::DECIMAL(12, 2) AS p90_days,
    quantile_cont(lead_days, 0.99)::DECIMAL(12, 2) AS p99_days,
    max(lead_days) AS max_days
FROM $dated_orders
GROUP BY ALL
