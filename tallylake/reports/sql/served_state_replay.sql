SELECT customer_id, transaction_date, (arg_max(cents, version) / 100)::FLOAT AS daily_total,
       min(version) AS first_version, max(version) AS last_version,
       max(version) <> (SELECT max(batch_version) FROM lake_commits) AS is_stale
FROM keyed_version_totals
GROUP BY customer_id, transaction_date
