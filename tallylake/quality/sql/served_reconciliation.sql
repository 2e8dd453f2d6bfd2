SELECT customer_id, transaction_date, cents / 100 AS lake_total, daily_total AS served_total,
       CASE WHEN s.customer_id IS NULL THEN 'missing'
            WHEN cents IS NULL THEN 'stale'
            WHEN daily_total = lake_total::FLOAT THEN 'equal'
            ELSE 'different'
       END AS status
FROM keyed_totals FULL JOIN served_totals s USING (customer_id, transaction_date)
