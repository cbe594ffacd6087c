SELECT f.*,
    c.* EXCLUDE (craftsman_id, load_dttm),
    p.* EXCLUDE (product_id, load_dttm),
    u.* EXCLUDE (customer_id, load_dttm),
    c.load_dttm AS craftsman_load_dttm,
    p.load_dttm AS products_load_dttm,
    u.load_dttm AS customer_load_dttm,
    greatest(c.load_dttm, p.load_dttm, u.load_dttm) AS member_load_dttm,
    coalesce(product_price, 0) AS amount,
    date_diff('day', order_created_date, order_completion_date)::INT AS lead_days,
    year(order_created_date) * 12 + month(order_created_date) AS month_no,
    strftime(order_created_date, '%Y-%m') AS report_period
FROM f_order f
JOIN d_craftsman c USING (craftsman_id)
JOIN d_product p USING (product_id)
JOIN d_customer u USING (customer_id)
