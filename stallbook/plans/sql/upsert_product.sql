-- Without product_id, whose new values are free.
SELECT * EXCLUDE (differs) FROM $merged_products
