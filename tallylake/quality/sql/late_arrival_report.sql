SELECT *,
       sum(txn_count) OVER (PARTITION BY transaction_date ORDER BY lag_days)
           / sum(txn_count) OVER (PARTITION BY transaction_date) AS share_arrived
FROM (
    SELECT txn_ts::DATE AS transaction_date, (committed_at::DATE - txn_ts::DATE)::INT AS lag_days, count(*) AS txn_count
    FROM (
        SELECT * FROM committed_rows
        WHERE transaction_id IS NOT NULL AND txn_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_version, txn_ts) = 1
    )
    GROUP BY ALL
)
