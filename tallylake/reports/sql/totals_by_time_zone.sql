SELECT zone_name, customer_id, timezone(zone_name, timezone('UTC', txn_ts))::DATE AS local_date,
       count(*) AS txn_count, sum(cents) / 100 AS daily_total
FROM (SELECT *, unnest(['Europe/Berlin', 'Asia/Kolkata']) AS zone_name FROM keyed_rows)
GROUP BY ALL
