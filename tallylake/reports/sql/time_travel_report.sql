SELECT *, arg_min(rows_visible, batch_version) OVER () AS first_version_rows,
       arg_max(rows_visible, batch_version) OVER () AS current_rows
FROM (
    SELECT c.* EXCLUDE (partition_by),
           (SELECT count(*) FROM lake_txns t WHERE t.batch_version = c.batch_version) AS rows_written,
           (SELECT count(*) FROM shown_rows s WHERE s.version = c.batch_version) AS rows_visible,
           (SELECT count(DISTINCT [transaction_id]) FROM shown_rows s WHERE s.version = c.batch_version) AS ids_visible
    FROM lake_commits c
)
