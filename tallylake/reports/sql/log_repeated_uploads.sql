SELECT * EXCLUDE (stats), first(log_version) OVER alike AS first_version, first(file_path) OVER alike AS first_path
FROM (
    SELECT table_id, log_version, line_no, line ->> '$.add.path' AS file_path,
           try_cast(line ->> '$.add.size' AS BIGINT) AS size_bytes, line ->> '$.add.stats' AS stats
    FROM (SELECT *, try_cast(action_json AS JSON) AS line FROM commit_log_lines)
)
WHERE size_bytes IS NOT NULL AND stats IS NOT NULL
WINDOW alike AS (PARTITION BY table_id, size_bytes, stats ORDER BY log_version, line_no)
QUALIFY log_version > first_version
