WITH centred AS (
    SELECT product_id, product_type, product_price,
        median(product_price::DECIMAL(19, 4)) OVER (PARTITION BY product_type) AS median_price
    FROM d_product
    WHERE product_price IS NOT NULL
), judged AS (
    SELECT *,
        (median(abs(product_price - median_price)) OVER (PARTITION BY product_type))
            ::DECIMAL(19, 4) AS median_deviation,
        CASE
            WHEN product_price <= 0 THEN 'not_positive'
            WHEN abs(product_price - median_price) > 10 * median_deviation THEN 'far_from_median'
        END AS reason,
        (SELECT count(*) FROM f_order f WHERE f.product_id = c.product_id) AS orders
    FROM centred c
)
SELECT *, (orders * product_price)::DECIMAL(25, 2) AS spend FROM judged WHERE reason IS NOT NULL
