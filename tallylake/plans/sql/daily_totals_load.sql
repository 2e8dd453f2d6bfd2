SELECT customer_id, transaction_date, (cents / 100)::FLOAT AS daily_total FROM keyed_totals
UNION ALL
SELECT * FROM served_totals ANTI JOIN keyed_totals USING (customer_id, transaction_date)
