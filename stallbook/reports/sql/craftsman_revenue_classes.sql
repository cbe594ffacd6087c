WITH earners AS (
    SELECT craftsman_id, sum(amount)::DECIMAL(25, 2) AS turnover
    FROM $warehouse_orders
    GROUP BY ALL
    HAVING turnover > 0
)
SELECT *,
    row_number() OVER ranking AS position,
    sum(turnover) OVER ranking / sum(turnover) OVER () AS cumulative_share,
    CASE
        WHEN sum(turnover) OVER ranking - turnover < 0.80 * sum(turnover) OVER () THEN 'A'
        WHEN sum(turnover) OVER ranking - turnover < 0.95 * sum(turnover) OVER () THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM earners
WINDOW ranking AS (ORDER BY turnover DESC, craftsman_id)
