SELECT merchant, date_trunc('hour', txn_ts) AS hour_start, count(*) AS row_count,
       count(*) FILTER ((amount > 0 AND isfinite(amount)) IS NOT TRUE) AS invalid_rows,
       coalesce(sum(amount) FILTER (amount > 0 AND isfinite(amount)), 0) AS gross_amount
FROM current_rows
WHERE txn_ts IS NOT NULL
GROUP BY ALL
