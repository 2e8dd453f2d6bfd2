SELECT snapshot_name, txn_ts::DATE AS transaction_date, count(*) AS row_count,
       count(DISTINCT transaction_id) AS id_count,
       coalesce(sum(amount) FILTER (amount > 0 AND isfinite(amount)), 0) AS positive_amount
FROM (
    SELECT 'previous' AS snapshot_name, transaction_id, amount, txn_ts FROM current_rows
    UNION ALL
    SELECT 'new', transaction_id, amount, txn_ts FROM delivered_rows
)
GROUP BY ALL
