WITH
-- Each committed version and the commits whose rows it shows.
shown_commits AS (
    SELECT v.batch_version AS version, c.batch_version
    FROM lake_commits v
    JOIN lake_commits c ON c.batch_version <= v.batch_version
    WHERE NOT EXISTS (
        SELECT 1 FROM lake_commits o
        WHERE o.write_mode = 'Overwrite' AND o.batch_version > c.batch_version AND o.batch_version <= v.batch_version
    )
),
committed_rows AS (
    SELECT t.*, c.committed_at FROM lake_txns t JOIN lake_commits c USING (batch_version)
),
shown_rows AS (
    SELECT s.version, t.* FROM shown_commits s JOIN lake_txns t USING (batch_version)
),
current_rows AS (
    SELECT * FROM lake_txns
    WHERE batch_version IN (
        SELECT batch_version FROM shown_commits WHERE version = (SELECT max(batch_version) FROM lake_commits)
    )
),
-- Copy number 1 of each id survives.
numbered_rows AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY customer_id NULLS FIRST, amount NULLS FIRST, txn_ts NULLS FIRST, merchant NULLS FIRST, batch_version
    ) AS copy_no
    FROM current_rows
),
clean_rows AS (
    SELECT transaction_id, customer_id, amount, txn_ts, merchant,
           txn_ts::DATE AS transaction_date, (amount * 100)::BIGINT AS cents
    FROM numbered_rows
    WHERE copy_no = 1 AND amount > 0 AND isfinite(amount)
),
keyed_rows AS (
    SELECT * FROM clean_rows WHERE customer_id IS NOT NULL AND txn_ts IS NOT NULL
),
keyed_totals AS (
    SELECT customer_id, transaction_date, sum(cents)::BIGINT AS cents FROM keyed_rows GROUP BY ALL
),
-- The totals of every version, each computed from scratch.
version_totals AS (
    SELECT version, customer_id, txn_ts::DATE AS transaction_date, sum((amount * 100)::BIGINT)::BIGINT AS cents
    FROM (
        SELECT * FROM shown_rows
        QUALIFY row_number() OVER (
            PARTITION BY version, transaction_id
            ORDER BY customer_id NULLS FIRST, amount NULLS FIRST, txn_ts NULLS FIRST
        ) = 1
    )
    WHERE amount > 0 AND isfinite(amount)
    GROUP BY ALL
),
keyed_version_totals AS (
    SELECT * FROM version_totals WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
headers AS (
    SELECT *,
           CASE WHEN trim(header_line, ' ') <> '' THEN string_split(lower(header_line), ',') END AS names,
           len(list_distinct(names)) = len(names) AS names_differ,
           names_differ
               AND list_has_all(['transaction_id', 'customer_id', 'amount', 'timestamp', 'merchant'], names) AS fits
    FROM landing_files
),
-- The cells of each non-blank line with sound quoting and its header's cell count.
delivered_cells AS (
    SELECT line_id, file_id, column_no, name,
           nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '') AS text,
           CASE WHEN regexp_full_match(text, '-?[0-9]{1,9}(\.[0-9]+)?') THEN text::DOUBLE END AS number,
           CASE WHEN regexp_full_match(
                   text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
               ) AND text NOT LIKE '0000%'
               THEN try_strptime(text[:19], '%Y-%m-%dT%H:%M:%S') - to_minutes(
                   CASE text[20] WHEN 'Z' THEN 0
                   ELSE (text[20] || '1')::INT * (text[21:22]::INT * 60 + text[24:25]::INT) END
               )
           END AS moment
    FROM (
        SELECT line_id, file_id, unnest(cells) AS cell, unnest(names) AS name,
               generate_subscripts(names, 1) AS column_no
        FROM (
            SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS cells
            FROM landing_lines JOIN headers USING (file_id)
            WHERE trim(raw_line, ' ') <> ''
        )
        WHERE array_to_string(cells, ',') = raw_line AND len(cells) = len(names)
    )
),
delivered_lines AS (
    SELECT l.line_id, l.file_id, h.arrived_at, h.fits, l.raw_line,
           CASE WHEN count(c.name) = 0 THEN 'bad_shape'
                WHEN bool_or(name = 'amount' AND text IS NOT NULL AND number IS NULL) THEN 'bad_amount'
                WHEN bool_or(name = 'timestamp' AND text IS NOT NULL AND moment IS NULL) THEN 'bad_timestamp'
           END AS fault,
           max(text) FILTER (name = 'transaction_id') AS transaction_id,
           max(text) FILTER (name = 'customer_id') AS customer_id,
           max(number) FILTER (name = 'amount') AS amount,
           max(moment) FILTER (name = 'timestamp') AS txn_ts,
           max(text) FILTER (name = 'merchant') AS merchant
    FROM landing_lines l
    JOIN headers h USING (file_id)
    LEFT JOIN delivered_cells c USING (line_id)
    WHERE trim(l.raw_line, ' ') <> ''
    GROUP BY ALL
),
delivered_rows AS (
    SELECT * FROM delivered_lines WHERE fits AND fault IS NULL
),
accepted_files AS (
    SELECT * FROM headers WHERE fits AND file_id NOT IN (SELECT file_id FROM delivered_lines WHERE fault IS NOT NULL)
),
-- The lake's rows and the served table after a daily run.
rows_after_run AS (
    SELECT transaction_id, customer_id, amount, txn_ts FROM current_rows
    UNION ALL
    SELECT transaction_id, customer_id, amount, txn_ts FROM delivered_rows SEMI JOIN accepted_files USING (file_id)
),
cents_after_run AS (
    SELECT customer_id, txn_ts::DATE AS transaction_date, sum((amount * 100)::BIGINT)::BIGINT AS cents
    FROM (
        SELECT * FROM rows_after_run
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY customer_id NULLS FIRST, amount NULLS FIRST, txn_ts NULLS FIRST
        ) = 1
    )
    WHERE amount > 0 AND isfinite(amount) AND customer_id IS NOT NULL AND txn_ts IS NOT NULL
    GROUP BY ALL
),
totals_after_run AS (
    SELECT customer_id, transaction_date, (cents / 100)::FLOAT AS daily_total FROM cents_after_run
),
served_after_run AS (
    SELECT * FROM totals_after_run
    UNION ALL
    SELECT * FROM served_totals ANTI JOIN totals_after_run USING (customer_id, transaction_date)
)
