WITH entries AS (
    SELECT 'lake' AS store_name, batch_version, txn_ts::DATE AS transaction_date, customer_id,
           batch_version IN (SELECT batch_version FROM lake_commits) AS counts
    FROM lake_txns
    UNION ALL
    SELECT 'served', NULL, transaction_date, customer_id, true FROM served_totals
)
SELECT store_name, batch_version, transaction_date,
       count(*) FILTER (is_erased) AS rows_erased,
       count(DISTINCT customer_id) FILTER (is_erased) AS customers_erased,
       count(*) FILTER (NOT is_erased) AS rows_left
FROM (
    SELECT *, count(*) FILTER (counts AND transaction_date >= '2025-03-31') OVER (PARTITION BY customer_id) = 0
        AND customer_id IS NOT NULL AS is_erased
    FROM entries
)
GROUP BY ALL
