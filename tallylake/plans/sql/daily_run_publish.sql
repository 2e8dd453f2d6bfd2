WITH
first_totals AS (
    SELECT customer_id, transaction_date, (cents / 100)::FLOAT AS daily_total FROM keyed_totals
),
stores AS (
    SELECT 1 AS run_no, * FROM served_totals
    UNION ALL SELECT 2, * FROM first_totals
    UNION ALL SELECT 2, * FROM served_totals ANTI JOIN first_totals USING (customer_id, transaction_date)
)
SELECT t.*, if(s.run_no IS NULL, 'insert', 'update') AS change_kind
FROM (SELECT 1 AS run_no, * FROM first_totals UNION ALL SELECT 2, * FROM totals_after_run) t
LEFT JOIN stores s USING (run_no, customer_id, transaction_date)
WHERE s.daily_total IS DISTINCT FROM t.daily_total
