SELECT report_period,
    (row_number() OVER (PARTITION BY report_period ORDER BY spend DESC, customer_id))::INT
        AS position,
    customer_id, customer_name, orders, spend,
    spend / nullif(sum(spend) OVER (PARTITION BY report_period), 0) AS spend_share
FROM $customer_months
QUALIFY position <= 10
