WITH pairs AS (
    SELECT craftsman_id, list_sort(list(DISTINCT order_created_date)) AS days,
        row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, craftsman_id) AS choice
    FROM $dated_orders
    GROUP BY customer_id, craftsman_id
)
SELECT craftsman_id,
    count(*) AS customers,
    count(days[2]) AS repeat_customers,
    median(days[2] - days[1])::DECIMAL(10, 1) AS median_return_days,
    count(*) FILTER (choice = 1) AS favourite_of
FROM pairs
GROUP BY ALL
