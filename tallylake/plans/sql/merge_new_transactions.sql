SELECT transaction_id, customer_id, amount, txn_ts, merchant, file_id
FROM delivered_rows ANTI JOIN current_rows USING (transaction_id)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, file_id, line_id) = 1
