SELECT nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id, amount,
       date_trunc('second', txn_ts) AS txn_ts, nullif(merchant, '') AS merchant
FROM current_rows
