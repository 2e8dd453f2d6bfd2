SELECT customer_id, transaction_date, (cents / 100)::FLOAT AS daily_total FROM keyed_totals
