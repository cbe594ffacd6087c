WITH reports AS (
    SELECT DISTINCT order_id, lower(trim(order_status, ' ')) AS status, status_dttm,
           status_dttm::DATE AS day
    FROM s1_status_log
    WHERE order_id IS NOT NULL AND status != '' AND day <= DATE '2025-02-01'
),
changes AS (
    SELECT order_id, status, day, row_number() OVER course AS position
    FROM reports
    WINDOW course AS (
        PARTITION BY order_id
        ORDER BY status_dttm, status IN ('done', 'cancelled'),
                 list_position(['created', 'in progress', 'delivery'], status) NULLS LAST, status
    )
    QUALIFY status IS DISTINCT FROM lag(status) OVER course
),
days AS (
    SELECT order_id, day, arg_max(status, position) AS status FROM changes GROUP BY order_id, day
),
stalls AS (
    SELECT *, lead(day) OVER course AS next_day, lead(status) OVER course AS next_status
    FROM days
    WINDOW course AS (PARTITION BY order_id ORDER BY day)
    QUALIFY status NOT IN ('done', 'cancelled') AND coalesce(next_day, DATE '2025-02-01') - day > 14
)
SELECT order_id, 'raised' AS event, day + 15 AS event_date, status AS order_status,
       day AS status_since, 15::BIGINT AS quiet_days
FROM stalls
UNION ALL
SELECT order_id, 'cleared', next_day, next_status, day, next_day - day
FROM stalls
WHERE next_day IS NOT NULL
