SELECT customer_id, transaction_date, sum(cents) / 100 AS daily_total FROM clean_rows GROUP BY ALL
