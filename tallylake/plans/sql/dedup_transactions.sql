SELECT transaction_id, customer_id, amount, txn_ts, merchant FROM numbered_rows WHERE copy_no = 1
