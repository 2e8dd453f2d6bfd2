SELECT table_id, log_version,
       epoch_ms(try_cast(info ->> 'timestamp' AS BIGINT)) AS committed_at,
       info ->> 'operation' AS operation_name,
       info ->> '$.operationParameters.mode' AS write_mode,
       try_cast(info ->> 'readVersion' AS BIGINT) AS read_version,
       CASE info ->> 'isBlindAppend' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_blind_append,
       try_cast(info ->> '$.operationMetrics.numFiles' AS BIGINT) AS num_files,
       try_cast(info ->> '$.operationMetrics.numOutputRows' AS BIGINT) AS num_output_rows,
       try_cast(info ->> '$.operationMetrics.numOutputBytes' AS BIGINT) AS num_output_bytes,
       files_added, files_removed, bad_lines
FROM (
    SELECT table_id, log_version, arg_min(json_extract(line, 'commitInfo'), line_no) AS info,
           count(line ->> 'add') AS files_added, count(line ->> 'remove') AS files_removed,
           count(*) - count(line) AS bad_lines
    FROM (SELECT *, try_cast(action_json AS JSON) AS line FROM commit_log_lines)
    GROUP BY ALL
)
