SELECT order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
    craftsman_id, product_id, product_price, product_type, lead_days AS diff_order_date,
    order_status, report_period, load_dttm AS order_load_dttm, customer_load_dttm,
    craftsman_load_dttm, products_load_dttm
FROM $warehouse_orders
WHERE greatest(load_dttm, member_load_dttm) > TIMESTAMP '2024-12-25'
