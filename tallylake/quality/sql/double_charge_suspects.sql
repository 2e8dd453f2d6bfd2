SELECT * EXCLUDE (gap), gap // 1000000 AS gap_seconds
FROM (
    SELECT transaction_id, customer_id, amount, txn_ts, merchant, lag(transaction_id) OVER purchase AS previous_id,
           epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER purchase) AS gap
    FROM keyed_rows
    WHERE transaction_id IS NOT NULL AND merchant IS NOT NULL
    WINDOW purchase AS (PARTITION BY customer_id, merchant, amount ORDER BY txn_ts, transaction_id)
)
WHERE gap <= 120000000
