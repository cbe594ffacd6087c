WITH months AS $customer_months
SELECT m.customer_id, m.report_period, m.spend,
    sum(if(e.month_no = m.month_no - 1, e.spend, 0))::DECIMAL(25, 2) AS previous_spend,
    sum(if(e.month_no >= m.month_no - 2, e.spend, 0))::DECIMAL(25, 2) AS spend_3_months,
    sum(e.spend)::DECIMAL(25, 2) AS lifetime_spend,
    min(nullif(m.month_no - e.month_no, 0))::INT AS months_since_last
FROM months m JOIN months e ON e.customer_id = m.customer_id AND e.month_no <= m.month_no
GROUP BY ALL
