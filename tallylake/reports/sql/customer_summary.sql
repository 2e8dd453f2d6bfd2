WITH activity AS (
    SELECT customer_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
           count(*) AS active_days, sum(cents) AS total_cents, median(cents::DOUBLE) / 100 AS median_daily_total
    FROM keyed_totals
    GROUP BY ALL
),
merchants AS (
    SELECT customer_id, sum(n)::BIGINT AS txn_count,
           first(merchant ORDER BY n DESC, merchant) FILTER (merchant IS NOT NULL) AS top_merchant
    FROM (SELECT customer_id, merchant, count(*) AS n FROM keyed_rows GROUP BY ALL)
    GROUP BY ALL
)
SELECT customer_id, first_date, last_date, active_days, txn_count, total_cents / 100 AS total_amount,
       median_daily_total, top_merchant, rank() OVER (ORDER BY total_cents DESC) AS spend_rank
FROM activity JOIN merchants USING (customer_id)
