SELECT t.customer_id, t.transaction_date, t.cents / 100 AS daily_total, count(*) AS baseline_days,
       median(b.cents::DOUBLE) / 100 AS baseline_median
FROM keyed_totals t
JOIN keyed_totals b ON b.customer_id = t.customer_id AND t.transaction_date - b.transaction_date BETWEEN 1 AND 28
GROUP BY t.customer_id, t.transaction_date, t.cents
HAVING count(*) >= 5 AND t.cents > 5 * median(b.cents::DOUBLE)
