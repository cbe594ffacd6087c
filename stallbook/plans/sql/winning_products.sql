SELECT DISTINCT ON (product_name, product_description, product_price)
    product_name, product_description, product_price, order_created_date, product_type
FROM $source_rows
WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
ORDER BY ALL DESC NULLS LAST
