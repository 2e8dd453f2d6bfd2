SELECT customer_id, transaction_date, coalesce(a.cents, 0) - coalesce(b.cents, 0) AS change_cents
FROM cents_after_run a
FULL JOIN keyed_totals b USING (customer_id, transaction_date)
WHERE change_cents <> 0
