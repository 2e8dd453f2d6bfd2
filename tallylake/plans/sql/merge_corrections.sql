SELECT transaction_id, customer_id, amount, txn_ts, merchant, 'kept' AS origin
FROM current_rows ANTI JOIN delivered_rows USING (transaction_id)
UNION ALL
SELECT transaction_id, customer_id, amount, txn_ts, merchant,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM current_rows) THEN 'replaced' ELSE 'inserted' END
FROM delivered_rows
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, file_id DESC, line_id DESC) = 1
