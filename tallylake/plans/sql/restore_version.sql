SELECT (SELECT max(batch_version) + 1 FROM lake_commits) AS new_version, version AS restored_version,
       transaction_id, customer_id, amount, txn_ts, merchant
FROM shown_rows
WHERE version = (SELECT max(batch_version) FROM lake_commits WHERE committed_at < TIMESTAMP '2025-03-23')
