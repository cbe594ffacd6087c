WITH steps AS (
    SELECT order_id, order_status AS status, status_dttm AS since,
           row_number() OVER course AS step,
           epoch_us(lead(status_dttm, 1, TIMESTAMP '2025-02-01') OVER course) - epoch_us(status_dttm) AS micros
    FROM s1_status_log
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND status_dttm < TIMESTAMP '2025-02-01'
    WINDOW course AS (
        PARTITION BY order_id
        ORDER BY status_dttm, order_status = 'done',
                 list_position(['created', 'in progress', 'delivery'], order_status) NULLS LAST, order_status
    )
)
SELECT order_id,
       min(since) FILTER (status = 'created') AS created_dttm,
       min(since) FILTER (status = 'in progress') AS in_progress_dttm,
       min(since) FILTER (status = 'delivery') AS delivery_dttm,
       min(since) FILTER (status = 'done') AS done_dttm,
       arg_max(status, step) AS current_status,
       sum(if(status = 'created', micros, 0)) / 86400e6 AS days_created,
       sum(if(status = 'in progress', micros, 0)) / 86400e6 AS days_in_progress,
       sum(if(status = 'delivery', micros, 0)) / 86400e6 AS days_delivery,
       coalesce(max(step) FILTER (status IN ('created', 'in progress', 'delivery'))
                > min(step) FILTER (status = 'done'), false) AS reopened
FROM steps
GROUP BY order_id
