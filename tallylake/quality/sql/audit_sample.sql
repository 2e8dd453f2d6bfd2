SELECT transaction_id, customer_id, amount, txn_ts, merchant, n / ceil(n / 100) AS sample_weight
FROM (
    SELECT *, count(*) OVER (PARTITION BY merchant) AS n,
           row_number() OVER (PARTITION BY merchant ORDER BY md5('audit:' || transaction_id), transaction_id) AS place
    FROM clean_rows
    WHERE transaction_id IS NOT NULL
)
WHERE place <= ceil(n / 100)
