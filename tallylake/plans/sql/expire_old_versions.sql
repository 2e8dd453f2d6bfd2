WITH retained AS (
    SELECT batch_version AS version FROM lake_commits
    QUALIFY batch_version = max(batch_version) OVER () OR committed_at >= max(committed_at) OVER () - INTERVAL 168 HOUR
),
versions AS (
    SELECT batch_version,
           CASE WHEN committed_at IS NULL THEN 'uncommitted'
                WHEN batch_version IN (SELECT version FROM retained) THEN 'retained'
                WHEN batch_version IN (SELECT batch_version FROM shown_commits JOIN retained USING (version))
                    THEN 'needed'
                ELSE 'expired'
           END AS status,
           coalesce(n, 0) AS rows_before
    FROM lake_commits FULL JOIN (SELECT batch_version, count(*) AS n FROM lake_txns GROUP BY ALL) USING (batch_version)
)
SELECT *, CASE WHEN status IN ('retained', 'needed') THEN rows_before ELSE 0 END AS rows_after FROM versions
