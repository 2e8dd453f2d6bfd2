SELECT customer_id, transaction_date, daily_total FROM served_totals
