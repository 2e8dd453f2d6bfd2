SELECT c.* EXCLUDE (cents), copies, first_version
FROM clean_rows c
JOIN (
    SELECT transaction_id, count(*) AS copies, min(batch_version) AS first_version FROM current_rows GROUP BY ALL
) ids ON ids.transaction_id IS NOT DISTINCT FROM c.transaction_id
