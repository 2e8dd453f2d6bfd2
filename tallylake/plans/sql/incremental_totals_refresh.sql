WITH steps AS (
    SELECT batch_version AS version, lag(batch_version) OVER (ORDER BY batch_version) AS previous
    FROM lake_commits
    QUALIFY batch_version > ALL (SELECT batch_version FROM lake_commits WHERE committed_at < TIMESTAMP '2025-04-21')
),
refreshed AS (
    SELECT n.customer_id, n.transaction_date, max(n.version) AS refreshed_version
    FROM keyed_version_totals n
    JOIN steps s USING (version)
    LEFT JOIN keyed_version_totals o
        ON o.version = s.previous AND o.customer_id = n.customer_id AND o.transaction_date = n.transaction_date
    WHERE n.cents IS DISTINCT FROM o.cents
    GROUP BY ALL
)
SELECT customer_id, transaction_date, (cents / 100)::FLOAT AS daily_total, refreshed_version
FROM keyed_totals LEFT JOIN refreshed USING (customer_id, transaction_date)
