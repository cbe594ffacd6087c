WITH aged AS (
    SELECT *,
        year(order_created_date) - year(customer_birthday)
            - (strftime(order_created_date, '%m%d') < strftime(customer_birthday, '%m%d'))::INT
            AS age
    FROM $dated_orders
), bands AS (
    SELECT
        CASE
            WHEN age IS NULL OR age NOT BETWEEN 0 AND 110 THEN 'unknown'
            WHEN age < 25 THEN '0-24'
            WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64'
            ELSE '65-110'
        END AS age_band,
        product_type,
        count(*) AS orders,
        count(DISTINCT customer_id) AS customers,
        sum(product_price)::DECIMAL(25, 2) AS spend,
        count(product_price) AS priced
    FROM aged
    GROUP BY ALL
)
SELECT * EXCLUDE (priced),
    (sign(spend) * ((abs(spend * 200)::HUGEINT + priced) // nullif(2 * priced, 0)) * 0.01)
        ::DECIMAL(15, 2) AS avg_price_order
FROM bands
