WITH members AS (
    SELECT d.*, coalesce(customer, customer_id) AS survivor,
        (SELECT count(*) FROM f_order f WHERE f.customer_id = d.customer_id) AS facts
    FROM d_customer d NATURAL LEFT JOIN $customer_ids
)
SELECT survivor AS customer_id, customer_name, customer_address, customer_birthday, customer_email,
    count(*) OVER family - 1 AS merged_members,
    (sum(facts) OVER family)::BIGINT AS orders,
    (sum(if(m.customer_id = survivor, 0, facts)) OVER family)::BIGINT AS moved_orders
FROM members m
WINDOW family AS (PARTITION BY survivor)
QUALIFY row_number() OVER (PARTITION BY survivor ORDER BY load_dttm DESC, m.customer_id DESC) = 1
