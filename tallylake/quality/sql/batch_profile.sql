SELECT c.batch_version, count(t.batch_version) AS num_records,
       min(transaction_id) AS transaction_id_min, max(transaction_id) AS transaction_id_max,
       num_records - count(transaction_id) AS transaction_id_nulls,
       min(customer_id) AS customer_id_min, max(customer_id) AS customer_id_max,
       num_records - count(customer_id) AS customer_id_nulls,
       min(amount) FILTER (NOT isnan(amount)) AS amount_min, max(amount) FILTER (NOT isnan(amount)) AS amount_max,
       num_records - count(amount) AS amount_nulls,
       min(txn_ts) AS txn_ts_min, max(txn_ts) AS txn_ts_max, num_records - count(txn_ts) AS txn_ts_nulls,
       min(merchant) AS merchant_min, max(merchant) AS merchant_max, num_records - count(merchant) AS merchant_nulls
FROM lake_commits c LEFT JOIN lake_txns t ON t.batch_version = c.batch_version
GROUP BY c.batch_version
