WITH days AS (
    SELECT customer_id, order_created_date AS day, count(*) AS facts,
        day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM f_order
    WHERE order_created_date IS NOT NULL
    GROUP BY customer_id, day
), placed AS (
    SELECT *,
        max(if(gap <= 7, NULL, day)) OVER (PARTITION BY customer_id ORDER BY day) AS first_date
    FROM days
)
SELECT customer_id, first_date, max(day) AS last_date, sum(facts)::BIGINT AS orders
FROM placed
GROUP BY ALL
