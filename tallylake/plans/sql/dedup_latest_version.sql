SELECT *, count(*) OVER (PARTITION BY transaction_id) - 1 AS superseded
FROM current_rows
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY batch_version DESC, customer_id NULLS FIRST, amount NULLS FIRST, txn_ts NULLS FIRST, merchant NULLS FIRST
) = 1
