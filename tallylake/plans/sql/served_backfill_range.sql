SELECT customer_id, transaction_date, (cents / 100)::FLOAT AS daily_total
FROM keyed_totals
WHERE transaction_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-23'
UNION ALL
SELECT * FROM served_totals WHERE transaction_date NOT BETWEEN DATE '2025-03-10' AND DATE '2025-03-23'
