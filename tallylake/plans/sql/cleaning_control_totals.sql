SELECT txn_ts::DATE AS transaction_date,
       count(*) AS rows_in,
       count(*) FILTER (copy_no > 1) AS duplicate_rows,
       count(*) FILTER (copy_no = 1 AND NOT is_clean) AS invalid_rows,
       count(*) FILTER (is_clean) AS clean_rows,
       coalesce(sum(amount) FILTER (is_clean), 0) AS clean_amount,
       coalesce(sum(amount) FILTER (is_clean AND (customer_id IS NULL OR txn_ts IS NULL)), 0) AS unservable_amount
FROM (SELECT *, (copy_no = 1 AND amount > 0 AND isfinite(amount)) IS TRUE AS is_clean FROM numbered_rows)
GROUP BY ALL
