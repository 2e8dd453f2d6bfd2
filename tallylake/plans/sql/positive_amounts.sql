SELECT * EXCLUDE (batch_version), txn_ts::DATE AS transaction_date
FROM current_rows
WHERE amount > 0 AND isfinite(amount)
