SELECT t.*, cutoff_ts
FROM lake_txns t
JOIN (
    SELECT c.batch_version, max(e.txn_ts) - INTERVAL 120 HOUR AS cutoff_ts
    FROM lake_commits c JOIN committed_rows e ON e.batch_version < c.batch_version AND e.txn_ts <= e.committed_at
    GROUP BY ALL
) USING (batch_version)
WHERE txn_ts < cutoff_ts
