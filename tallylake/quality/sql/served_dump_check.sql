WITH lines AS (
    SELECT line_id, [trim(cell, ' ' || chr(13)) FOR cell IN string_split(raw_line, ',')] AS cells
    FROM served_dump_lines
    WHERE cells NOT IN ([''], ['customer_id', 'transaction_date', 'daily_total'])
),
readable AS (
    SELECT line_id, cells[1] AS customer_id, try_cast(cells[2] AS DATE) AS transaction_date,
           try_cast(cells[3] AS DOUBLE) AS listed_total
    FROM lines
    WHERE len(cells) = 3 AND cells[1] <> '' AND transaction_date >= DATE '0001-01-01'
        AND regexp_full_match(cells[2], '\d{4}-\d\d-\d\d')
        AND regexp_full_match(cells[3], 'null|-?[0-9]{1,9}(\.[0-9]+)?')
)
SELECT line_id, customer_id, transaction_date, listed_total, daily_total AS served_total,
       CASE WHEN customer_id IS NULL THEN 'malformed'
            WHEN s.customer_id IS NULL THEN 'absent'
            WHEN (listed_total IS NULL AND daily_total IS NULL) OR abs(listed_total - daily_total) < 0.005 THEN 'equal'
            ELSE 'different'
       END AS status
FROM lines
LEFT JOIN readable USING (line_id)
LEFT JOIN served_totals s USING (customer_id, transaction_date)
