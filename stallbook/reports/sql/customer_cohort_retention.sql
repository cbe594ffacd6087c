WITH months AS $customer_months, firsts AS (
    SELECT customer_id, arg_min(report_period, month_no) AS cohort, min(month_no) AS first_no,
        count(*) OVER (PARTITION BY min(month_no)) AS cohort_size
    FROM months
    GROUP BY customer_id
)
SELECT cohort, (month_no - first_no)::INT AS month_offset, cohort_size,
    count(*) AS active_customers,
    count(*) / cohort_size AS retention,
    sum(spend)::DECIMAL(25, 2) AS spend
FROM months JOIN firsts USING (customer_id)
GROUP BY cohort, month_offset, cohort_size
