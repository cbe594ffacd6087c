SELECT ['month_category', 'month', 'category', 'total'][grouping(report_period, product_type) + 1]
        AS level,
    report_period, product_type,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT craftsman_id) AS craftsmen,
    sum(amount)::DECIMAL(25, 2) AS turnover,
    round(sum(amount) * 0.1, 2)::DECIMAL(25, 2) AS platform_money
FROM $dated_orders
GROUP BY CUBE (report_period, product_type)
HAVING orders > 0
