SELECT file_id, batch_version, transaction_id, customer_id, amount, txn_ts, merchant
FROM delivered_rows
JOIN (
    SELECT file_id,
           (SELECT coalesce(max(batch_version), -1) FROM lake_commits)
               + row_number() OVER (ORDER BY arrived_at, file_id) AS batch_version
    FROM accepted_files
) USING (file_id)
