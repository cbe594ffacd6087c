SELECT order_id AS source_order_id, order_created_date, order_completion_date, order_status,
    craftsman AS craftsman_id, product AS product_id, customer AS customer_id,
    craftsman IS NOT NULL AND product IS NOT NULL AND customer IS NOT NULL AS resolved
FROM (SELECT DISTINCT * EXCLUDE (source) FROM $resolved_source_rows)
