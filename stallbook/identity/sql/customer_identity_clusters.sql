WITH RECURSIVE accounts AS $account_traits, links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (name, birthday)
), reach AS (
    SELECT customer_id, customer_id AS reached FROM accounts
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS person_id, count(*) AS accounts FROM reach GROUP BY ALL
