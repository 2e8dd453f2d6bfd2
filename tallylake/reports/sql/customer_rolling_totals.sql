SELECT customer_id, transaction_date, cents / 100 AS daily_total,
       sum(cents) OVER (own RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 100 AS total_7d,
       sum(cents) OVER own / 100 AS running_total,
       (transaction_date - lag(transaction_date) OVER own)::INT AS days_since_previous
FROM keyed_totals
WINDOW own AS (PARTITION BY customer_id ORDER BY transaction_date)
