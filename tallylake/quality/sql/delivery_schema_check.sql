SELECT file_id,
       CASE WHEN names IS NULL THEN 'no_header'
            WHEN NOT names_differ THEN 'repeated_column'
            WHEN NOT fits THEN 'unknown_column'
            WHEN faults > 0 THEN 'bad_lines'
            ELSE 'accepted'
       END AS verdict,
       array_to_string(list_sort(list_distinct([n FOR n IN names IF NOT list_contains(known, n)])), ',')
           AS unknown_columns,
       CASE WHEN names IS NOT NULL
           THEN array_to_string([n FOR n IN known IF NOT list_contains(names, n)], ',')
       END AS missing_columns,
       coalesce(lines, 0) AS data_lines,
       CASE WHEN fits THEN coalesce(faults, 0) END AS bad_lines,
       CASE WHEN fits THEN first_fault END AS first_bad_line_id
FROM (SELECT *, ['amount', 'customer_id', 'merchant', 'timestamp', 'transaction_id'] AS known FROM headers)
LEFT JOIN (
    SELECT file_id, count(*) AS lines, count(fault) AS faults, min(line_id) FILTER (fault IS NOT NULL) AS first_fault
    FROM delivered_lines
    GROUP BY ALL
) USING (file_id)
