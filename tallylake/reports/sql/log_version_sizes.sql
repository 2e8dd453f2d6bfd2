WITH actions AS (
    SELECT table_id, log_version, line_no, try_cast(action_json AS JSON) AS line,
           coalesce(line ->> '$.add.path', line ->> '$.remove.path') AS path,
           (line ->> '$.add.path') IS NOT NULL AS is_add,
           try_cast(line ->> '$.add.size' AS BIGINT) AS size,
           try_cast(try_cast(line ->> '$.add.stats' AS JSON) ->> 'numRecords' AS BIGINT) AS records
    FROM commit_log_lines
),
versions AS (SELECT DISTINCT table_id, log_version FROM commit_log_lines),
live AS (
    SELECT v.table_id, v.log_version, path, size, records
    FROM versions v JOIN actions a ON a.table_id = v.table_id AND a.log_version <= v.log_version
    WHERE path IS NOT NULL
    QUALIFY is_add
        AND row_number() OVER (
            PARTITION BY v.table_id, v.log_version, path ORDER BY a.log_version DESC, line_no DESC
        ) = 1
)
SELECT table_id, log_version, count(path) AS live_files, coalesce(sum(size), 0)::BIGINT AS live_bytes,
       coalesce(sum(records), 0)::BIGINT AS live_rows, count(path) - count(records) AS files_without_count
FROM versions LEFT JOIN live USING (table_id, log_version)
GROUP BY ALL
