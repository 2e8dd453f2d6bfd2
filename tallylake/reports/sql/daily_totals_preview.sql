SELECT customer_id, transaction_date, cents / 100 AS daily_total
FROM keyed_totals
ORDER BY customer_id, transaction_date
LIMIT 20
