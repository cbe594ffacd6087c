SELECT stored_order_id IS NULL AS is_new, old_status, order_status AS new_status,
    count(*) AS orders,
    count(stored_order_id) FILTER (old_completion IS DISTINCT FROM order_completion_date)
        AS completion_changed
FROM $winners_with_stored_facts
GROUP BY ALL
