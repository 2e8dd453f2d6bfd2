WITH members AS (
    SELECT customer_id, date_trunc('week', min(txn_ts))::DATE AS cohort_week FROM keyed_rows GROUP BY ALL
)
SELECT cohort_week, ((transaction_date - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(cents) / 100 AS total_amount
FROM keyed_rows
JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM members) USING (customer_id)
GROUP BY cohort_week, weeks_since, cohort_size
