SELECT transaction_date, count(*) FILTER (in_lake) AS lake_rows, count(*) FILTER (NOT in_lake) AS served_keys,
       coalesce(sum(daily_total::DOUBLE) FILTER (isfinite(daily_total)), 0) AS served_sum
FROM (
    SELECT transaction_date, daily_total, false AS in_lake FROM served_after_run
    UNION ALL
    SELECT txn_ts::DATE, NULL, true FROM rows_after_run
)
GROUP BY ALL
