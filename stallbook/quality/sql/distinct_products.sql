SELECT DISTINCT product_name, product_description, product_price, product_type FROM $source_rows
