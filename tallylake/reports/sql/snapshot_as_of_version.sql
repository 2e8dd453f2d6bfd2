SELECT version AS as_of_version, batch_version, transaction_id, customer_id, amount, txn_ts, merchant
FROM shown_rows
WHERE version IN (
    SELECT unnest([
        min(batch_version),
        max(batch_version) FILTER (
            batch_version < (SELECT max(batch_version) FROM lake_commits WHERE write_mode = 'Overwrite')
        ),
        max(batch_version)
    ])
    FROM lake_commits
)
