SELECT m.*, u.* EXCLUDE (customer_id, load_dttm), top_product_category, top_craftsman,
    concat_ws(',',
        if(customer_name IS NULL, 'customer_name', NULL),
        if(customer_address IS NULL, 'customer_address', NULL),
        if(customer_birthday IS NULL, 'customer_birthday', NULL),
        if(customer_email IS NULL, 'customer_email', NULL),
        if(customer_money_spend IS NULL, 'customer_money_spend', NULL),
        if(top_product_category IS NULL, 'top_product_category', NULL),
        if(report_period IS NULL, 'report_period', NULL),
        if(abs(customer_money_spend) > 9999999999999.99, 'money_range', NULL),
        if(length(report_period) > 7, 'period_length', NULL)
    ) AS broken_rules
FROM $customer_month_metrics m
JOIN $customer_favourites USING (customer_id)
JOIN d_customer u USING (customer_id)
