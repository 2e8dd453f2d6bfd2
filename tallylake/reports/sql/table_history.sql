SELECT c.* EXCLUDE (partition_by),
       (SELECT count(*) FROM lake_txns t WHERE t.batch_version = c.batch_version) AS rows_written,
       (SELECT count(*) FROM shown_rows s WHERE s.version = c.batch_version) AS rows_visible,
       NULL AS num_files,
       NULL AS num_output_bytes
FROM lake_commits c
