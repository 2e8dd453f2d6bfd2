SELECT r.* EXCLUDE (copy_no),
       CASE WHEN r.customer_id IS DISTINCT FROM s.customer_id OR r.amount IS DISTINCT FROM s.amount
                OR r.txn_ts IS DISTINCT FROM s.txn_ts OR r.merchant IS DISTINCT FROM s.merchant
                THEN 'conflicting_duplicate'
            WHEN r.copy_no > 1 THEN 'exact_duplicate'
            WHEN r.amount IS NULL THEN 'null_amount'
            WHEN NOT isfinite(r.amount) THEN 'non_finite_amount'
            WHEN r.amount = 0 THEN 'zero_amount'
            WHEN r.amount < 0 THEN 'negative_amount'
       END AS reason
FROM numbered_rows r
JOIN numbered_rows s ON s.copy_no = 1 AND s.transaction_id IS NOT DISTINCT FROM r.transaction_id
WHERE reason IS NOT NULL
