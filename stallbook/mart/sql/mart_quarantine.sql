SELECT * REPLACE (avg_price_order::DECIMAL(25, 2) AS avg_price_order)
FROM $checked_candidates
WHERE broken_rules <> ''
