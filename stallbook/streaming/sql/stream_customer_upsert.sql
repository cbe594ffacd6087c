-- The batch merge with source 1 alone, and without customer_id, whose new values are free.
WITH s2_orders AS (FROM main.s2_orders WHERE false),
    s3_orders AS (FROM main.s3_orders WHERE false),
    s4_orders AS (FROM main.s4_orders WHERE false)
SELECT * EXCLUDE (load_dttm) FROM $upsert_customer
