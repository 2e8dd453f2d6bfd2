SELECT version AS batch_version, transaction_id, customer_id, amount, txn_ts, merchant,
       sum(sign)::BIGINT AS copies_change
FROM (
    SELECT * EXCLUDE (batch_version), 1 AS sign FROM shown_rows
    UNION ALL
    SELECT next_version, s.* EXCLUDE (version, batch_version), -1
    FROM shown_rows s
    JOIN (
        SELECT batch_version AS version, lead(batch_version) OVER (ORDER BY batch_version) AS next_version
        FROM lake_commits
    ) USING (version)
    WHERE next_version IS NOT NULL
)
GROUP BY ALL
HAVING copies_change <> 0
