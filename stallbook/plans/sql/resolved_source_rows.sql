SELECT *
FROM (SELECT DISTINCT * FROM $source_rows)
NATURAL LEFT JOIN $craftsman_ids
NATURAL LEFT JOIN $product_ids
NATURAL LEFT JOIN $customer_ids
