SELECT *
FROM (
    SELECT DISTINCT customer_id FROM lake_txns
    WHERE customer_id IS NOT NULL AND batch_version = (SELECT max(batch_version) FROM lake_commits)
)
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC)::INT AS recency
    FROM served_totals
    QUALIFY recency <= 7
) USING (customer_id)
