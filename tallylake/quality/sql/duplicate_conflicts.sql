SELECT transaction_id, count(*) AS copies, count(DISTINCT (customer_id, amount, txn_ts, merchant)) AS variants,
       min(batch_version) AS first_version, max(batch_version) AS last_version,
       count(DISTINCT [customer_id]) > 1 AS customer_differs,
       count(DISTINCT [amount]) > 1 AS amount_differs,
       count(DISTINCT [txn_ts]) > 1 AS time_differs,
       count(DISTINCT [merchant]) > 1 AS merchant_differs,
       count(DISTINCT (amount > 0 AND isfinite(amount)) IS TRUE) > 1 AS validity_differs
FROM current_rows
WHERE transaction_id IS NOT NULL
GROUP BY ALL
HAVING variants > 1
