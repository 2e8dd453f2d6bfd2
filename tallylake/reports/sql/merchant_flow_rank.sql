WITH RECURSIVE steps AS (
    SELECT merchant AS target, lag(merchant) OVER (PARTITION BY customer_id ORDER BY txn_ts, transaction_id) AS source
    FROM keyed_rows
    WHERE transaction_id IS NOT NULL AND merchant IS NOT NULL
),
moves AS (SELECT source, target, count(*) AS weight FROM steps WHERE source <> target GROUP BY ALL),
merchants AS (
    SELECT merchant, count(*) OVER () AS n,
           (SELECT coalesce(sum(weight), 0)::BIGINT FROM moves WHERE target = merchant) AS moves_in,
           (SELECT coalesce(sum(weight), 0)::BIGINT FROM moves WHERE source = merchant) AS moves_out
    FROM (SELECT DISTINCT target AS merchant FROM steps)
),
scores(iteration, merchant, score) AS (
    SELECT 0, merchant, 1 / n FROM merchants
    UNION ALL
    SELECT iteration + 1, merchant,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(CASE moves_out WHEN 0 THEN score ELSE 0 END) OVER () / n)
    FROM scores
    JOIN merchants USING (merchant)
    LEFT JOIN (
        SELECT target, sum(score * weight / moves_out) AS received
        FROM scores JOIN merchants USING (merchant) JOIN moves ON source = merchant
        GROUP BY ALL
    ) ON target = merchant
    WHERE iteration < 20
)
SELECT merchant, moves_in, moves_out, score FROM merchants JOIN scores USING (merchant) WHERE iteration = 20
