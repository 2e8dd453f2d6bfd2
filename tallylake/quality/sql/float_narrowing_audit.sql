SELECT customer_id, transaction_date, cents / 100 AS exact_total, exact_total::FLOAT AS served_total,
       round(served_total::DOUBLE * 100)::BIGINT - cents AS error_cents
FROM keyed_totals
WHERE error_cents <> 0
