WITH
exported AS (
    SELECT nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id, amount,
           date_trunc('second', txn_ts) AS txn_ts, txn_ts::DATE AS transaction_date,
           if(batch_version < (SELECT max(batch_version) FROM lake_commits), 1, 2) AS first_run
    FROM current_rows
),
run_totals AS (
    SELECT run, customer_id, transaction_date, sum((amount * 100)::BIGINT) AS cents
    FROM (
        SELECT * FROM exported JOIN (VALUES (1), (2)) runs (run) ON run >= first_run
        QUALIFY row_number() OVER (
            PARTITION BY run, transaction_id ORDER BY customer_id NULLS FIRST, amount NULLS FIRST, txn_ts NULLS FIRST
        ) = 1
    )
    WHERE amount > 0 AND isfinite(amount)
    GROUP BY ALL
)
SELECT customer_id, transaction_date, (arg_max(cents, run) / 100)::FLOAT AS daily_total, lake_rows
FROM run_totals
JOIN (SELECT customer_id, transaction_date, count(*) AS lake_rows FROM exported GROUP BY ALL)
    USING (customer_id, transaction_date)
GROUP BY ALL
