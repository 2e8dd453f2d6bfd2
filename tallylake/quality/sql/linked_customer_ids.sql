WITH RECURSIVE claims AS (
    SELECT DISTINCT transaction_id, customer_id FROM current_rows WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM claims a JOIN claims b USING (transaction_id)
),
reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM claims
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
