WITH candidates AS $checked_candidates, broken AS (
    SELECT customer_id, unnest(string_split(broken_rules, ',')) AS rule FROM candidates
), rules AS (
    SELECT unnest([
        'customer_name', 'customer_address', 'customer_birthday', 'customer_email',
        'customer_money_spend', 'top_product_category', 'report_period', 'money_range',
        'period_length'
    ]) AS rule
)
SELECT rule,
    count(customer_id) AS bad_rows,
    count(DISTINCT customer_id) AS bad_customers,
    (SELECT count(*) FROM candidates) AS candidate_rows,
    NOT EXISTS (FROM candidates WHERE broken_rules <> '') AS published
FROM rules LEFT JOIN broken USING (rule)
GROUP BY rule
