SELECT grain, period_start, customer_id, sum(cents) / 100 AS total_amount, count(*) AS txn_count,
       count(DISTINCT transaction_date) AS active_days
FROM (
    SELECT *, unnest(['week', 'month', 'all']) AS grain,
           unnest([date_trunc('week', txn_ts), date_trunc('month', txn_ts), NULL])::DATE AS period_start
    FROM keyed_rows
)
GROUP BY grain, period_start, ROLLUP (customer_id)
