WITH cells (table_name, row_id, column_name, old_value, new_value) AS (
    SELECT 'd_craftsman', stored_id, unnest(['craftsman_address', 'craftsman_birthday']),
        unnest([d.craftsman_address, d.craftsman_birthday::VARCHAR]),
        unnest([m.craftsman_address, m.craftsman_birthday::VARCHAR])
    FROM $merged_craftsmen m JOIN d_craftsman d ON craftsman_id = stored_id
    UNION ALL
    SELECT 'd_product', stored_id, 'product_type', d.product_type, m.product_type
    FROM $merged_products m JOIN d_product d ON product_id = stored_id
    UNION ALL
    SELECT 'd_customer', stored_id, unnest(['customer_address', 'customer_birthday']),
        unnest([d.customer_address, d.customer_birthday::VARCHAR]),
        unnest([m.customer_address, m.customer_birthday::VARCHAR])
    FROM $merged_customers m JOIN d_customer d ON customer_id = stored_id
    UNION ALL
    SELECT 'f_order', stored_order_id, unnest(['order_completion_date', 'order_status']),
        unnest([old_completion::VARCHAR, old_status]),
        unnest([order_completion_date::VARCHAR, order_status])
    FROM $winners_with_stored_facts WHERE stored_order_id IS NOT NULL
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
