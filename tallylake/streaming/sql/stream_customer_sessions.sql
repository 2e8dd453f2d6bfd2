WITH purchases AS (
    SELECT *, txn_ts > lag(txn_ts) OVER (PARTITION BY customer_id ORDER BY txn_ts) + INTERVAL 30 MINUTE AS after_pause
    FROM (
        SELECT DISTINCT transaction_id, customer_id, amount, txn_ts
        FROM current_rows
        WHERE customer_id IS NOT NULL AND txn_ts IS NOT NULL AND amount > 0 AND isfinite(amount)
    )
)
SELECT customer_id, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS txn_count, sum(amount) AS total_amount
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY txn_ts) AS trip FROM purchases)
GROUP BY customer_id, trip
