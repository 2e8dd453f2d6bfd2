SELECT batch_version, rule_name, count(written) AS rows_checked, count(written) - count(kept) AS null_rows,
       count(*) FILTER (NOT kept) AS violations
FROM (
    SELECT c.batch_version, t.batch_version AS written,
           unnest(['transaction_id', 'customer_id', 'amount', 'txn_ts', 'merchant']) AS rule_name,
           unnest([
               regexp_full_match(transaction_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'),
               regexp_full_match(customer_id, 'C[0-9]{5,}'),
               amount BETWEEN -50 AND 500,
               txn_ts BETWEEN committed_at - INTERVAL 120 HOUR AND committed_at,
               regexp_full_match(merchant, 'STORE_[0-9]+')
           ]) AS kept
    FROM lake_commits c LEFT JOIN lake_txns t ON t.batch_version = c.batch_version
)
GROUP BY ALL
