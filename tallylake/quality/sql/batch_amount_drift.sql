WITH counts AS (
    SELECT batch_version,
           CASE WHEN amount IS NULL OR isnan(amount) THEN 12
                WHEN amount <= 0 THEN 0
                WHEN amount > 500 THEN 11
                ELSE ceil(amount / 50)::INT
           END AS bin,
           count(*) AS n
    FROM lake_txns
    GROUP BY ALL
),
bins AS (
    SELECT batch_version, coalesce(n, 0) AS own,
           sum(own) OVER (PARTITION BY bin ORDER BY batch_version) - own AS earlier
    FROM (SELECT batch_version, unnest(range(13)) AS bin FROM lake_commits) LEFT JOIN counts USING (batch_version, bin)
),
shares AS (
    SELECT *, (own + 1) / sum(own + 1) OVER batch AS p, (earlier + 1) / sum(earlier + 1) OVER batch AS q
    FROM bins
    WINDOW batch AS (PARTITION BY batch_version)
)
SELECT batch_version, sum(own)::BIGINT AS row_count, sum(earlier)::BIGINT AS baseline_rows,
       CASE WHEN sum(own) > 0 AND sum(earlier) > 0 THEN sum((p - q) * ln(p / q)) END AS drift_index
FROM shares
GROUP BY ALL
