SELECT order_id, product_id, craftsman_id, customer_id, order_created_date, order_completion_date,
    order_status, load_dttm, product_type, product_price
FROM $warehouse_orders
WHERE customer_id IN (SELECT customer_id FROM $delta_orders)
