WITH places AS (
    SELECT batch_version AS version, row_number() OVER (ORDER BY batch_version) AS place FROM lake_commits
),
runs AS (
    SELECT customer_id, transaction_date, cents, run, min(version) AS from_version, max(place) + 1 AS place
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY customer_id, transaction_date, cents ORDER BY place) AS run
        FROM keyed_version_totals JOIN places USING (version)
    )
    GROUP BY ALL
)
SELECT customer_id, transaction_date, from_version, version AS to_version, cents / 100 AS daily_total
FROM runs LEFT JOIN places USING (place)
