WITH RECURSIVE ends AS (
    SELECT 'craftsman ' || craftsman_id AS seller, 'customer ' || customer_id AS buyer FROM f_order
), edges AS (
    SELECT giver, taker, count(*) / sum(count(*)) OVER (PARTITION BY giver) AS part
    FROM (SELECT seller AS giver, buyer AS taker FROM ends UNION ALL SELECT buyer, seller FROM ends)
    GROUP BY giver, taker
), scores AS (
    SELECT DISTINCT giver AS node, 0 AS step, 1::DOUBLE AS score FROM edges
    UNION ALL
    SELECT taker, step + 1, 0.15 + 0.85 * sum(score * part)
    FROM scores JOIN edges ON giver = node
    WHERE step < 10
    GROUP BY taker, step
)
SELECT craftsman_id, count(DISTINCT customer_id) AS customers, score
FROM f_order JOIN scores ON node = 'craftsman ' || craftsman_id AND step = 10
GROUP BY ALL
