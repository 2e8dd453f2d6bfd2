WITH
actions AS (
    SELECT *, if(json_valid(action_json), action_json, '{}')::JSON AS action FROM import_log_lines
),
versions AS (
    SELECT table_id, log_version,
           epoch_ms(first(try_cast(action ->> '$.commitInfo.timestamp' AS BIGINT) ORDER BY line_id)
               FILTER (json_exists(action, '$.commitInfo'))) AS committed_at
    FROM actions
    GROUP BY ALL
),
live_files AS (
    SELECT v.table_id, v.log_version, coalesce(action ->> '$.add.path', action ->> '$.remove.path') AS file_path,
           action ->> '$.add.stats' AS stats
    FROM versions v
    JOIN actions a ON a.table_id = v.table_id AND a.log_version <= v.log_version
    WHERE file_path IS NOT NULL
    QUALIFY json_exists(action, '$.add') AND row_number() OVER (
        PARTITION BY v.table_id, v.log_version, file_path ORDER BY a.log_version DESC, line_id DESC
    ) = 1
),
contents AS (
    SELECT table_id, log_version, count(*) AS rows_shown, count(DISTINCT transaction_id) AS ids,
           sum(if(amount > 0 AND isfinite(amount), amount * 100, 0)::BIGINT) AS cents
    FROM live_files JOIN import_file_rows USING (table_id, file_path)
    GROUP BY ALL
),
damage AS (
    SELECT table_id, log_version, count(*) AS files
    FROM live_files f
    WHERE try_cast(if(json_valid(stats), stats, '{}') ->> '$.numRecords' AS BIGINT)
        <> (SELECT count(*) FROM import_file_rows r WHERE r.table_id = f.table_id AND r.file_path = f.file_path)
    GROUP BY ALL
)
SELECT table_id, log_version, committed_at, coalesce(rows_shown, 0) AS row_count, coalesce(ids, 0) AS id_count,
       coalesce(cents, 0) / 100 AS positive_amount, coalesce(files, 0) AS damaged_files
FROM versions LEFT JOIN contents USING (table_id, log_version) LEFT JOIN damage USING (table_id, log_version)
