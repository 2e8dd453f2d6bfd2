SELECT transaction_date,
       row_number() OVER (PARTITION BY transaction_date ORDER BY cents DESC, customer_id)::INT AS day_rank,
       customer_id, cents / 100 AS daily_total
FROM keyed_totals
QUALIFY day_rank <= 10
