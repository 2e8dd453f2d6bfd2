SELECT file_id, column_no::INT AS column_no, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN count(number) FILTER (text NOT LIKE '%.%') = count(text) THEN 'int'
            WHEN count(number) = count(text) THEN 'double'
            WHEN count(moment) = count(text) THEN 'timestamp'
            ELSE 'string'
       END AS inferred_type,
       count(text) AS filled_cells,
       count(line_id) - count(text) AS null_cells
FROM (
    SELECT file_id, generate_subscripts(names, 1) AS column_no, unnest(string_split(header_line, ',')) AS column_name
    FROM headers
    WHERE names IS NOT NULL
)
LEFT JOIN delivered_cells USING (file_id, column_no)
GROUP BY ALL
