SELECT file_id,
       count(*) FILTER (NOT is_stored) AS new_ids,
       count(*) FILTER (is_stored AND is_same) AS resent_ids,
       count(*) FILTER (is_stored AND NOT is_same) AS changed_ids
FROM (
    SELECT file_id, count(s.copy_no) > 0 AS is_stored,
           bool_and(
               (d.customer_id, d.amount, d.txn_ts, d.merchant)
               IS NOT DISTINCT FROM (s.customer_id, s.amount, s.txn_ts, s.merchant)
           ) AS is_same
    FROM delivered_rows d
    LEFT JOIN numbered_rows s ON s.transaction_id = d.transaction_id AND s.copy_no = 1
    WHERE d.transaction_id IS NOT NULL
    GROUP BY file_id, d.transaction_id
)
GROUP BY file_id
