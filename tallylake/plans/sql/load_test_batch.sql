WITH numbers AS (SELECT row_number() OVER () - 1 AS i FROM lake_txns)
SELECT concat_ws('-', h[1:8], h[9:12], h[13:16], h[17:20], h[21:32]) AS transaction_id,
       'C' || (10000 + ('0x' || h[1:8])::BIGINT % 90000) AS customer_id,
       (('0x' || h[9:16])::BIGINT % 55001 - 5000) / 100 AS amount,
       TIMESTAMP '2025-04-29' - to_seconds(('0x' || h[17:24])::BIGINT % 432000) AS txn_ts,
       'STORE_' || (1 + ('0x' || h[25:32])::BIGINT % 50) AS merchant
FROM (SELECT md5('42:' || i) AS h FROM (SELECT i FROM numbers UNION ALL SELECT i FROM numbers WHERE i < 20))
