-- Without id, whose values are free.
SELECT * EXCLUDE (broken_rules) REPLACE (
    customer_money_spend::DECIMAL(15, 2) AS customer_money_spend,
    platform_money::DECIMAL(15, 2) AS platform_money
)
FROM $checked_candidates
WHERE broken_rules = ''
