SELECT table_id, log_version, line_no, file ->> 'path' AS file_path,
       try_cast(file ->> 'size' AS BIGINT) AS size_bytes,
       try_cast(stats ->> 'numRecords' AS BIGINT) AS num_records,
       try_cast(stats ->> '$.minValues.amount' AS DOUBLE) AS amount_min,
       try_cast(stats ->> '$.maxValues.amount' AS DOUBLE) AS amount_max,
       try_strptime(stats ->> '$.minValues.timestamp', '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_min,
       try_strptime(stats ->> '$.maxValues.timestamp', '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_max,
       CASE WHEN list_count(null_counts) = len(null_counts) THEN list_sum(null_counts)::BIGINT END AS null_cells
FROM (
    SELECT *, try_cast(action_json AS JSON) ->> 'add' AS file, try_cast(file ->> 'stats' AS JSON) AS stats,
           try_cast(stats ->> '$.nullCount.*' AS BIGINT[]) AS null_counts
    FROM commit_log_lines
)
WHERE file IS NOT NULL
