SELECT line_id, file_id, transaction_id, customer_id, amount, txn_ts, merchant FROM delivered_rows
