SELECT merchant, transaction_date, count(*) AS txn_count, count(DISTINCT customer_id) AS customer_count,
       sum(cents) / 100 AS daily_total, sum(cents) / sum(sum(cents)) OVER (PARTITION BY transaction_date) AS day_share
FROM clean_rows
GROUP BY merchant, transaction_date
