SELECT customer_id, transaction_date, cents / 100 AS daily_total, version AS as_of_version
FROM version_totals
WHERE version = (SELECT max(batch_version) FROM lake_commits WHERE committed_at <= TIMESTAMP '2025-04-01')
