WITH ids AS (
    SELECT *, count(*) OVER (PARTITION BY batch_version) AS size
    FROM (SELECT DISTINCT batch_version, transaction_id FROM committed_rows WHERE transaction_id IS NOT NULL)
),
contents AS (
    SELECT batch_version, list_sort(list((transaction_id, customer_id, amount, txn_ts, merchant))) AS content
    FROM committed_rows
    GROUP BY ALL
),
pairs AS (
    SELECT e.batch_version AS earlier_version, l.batch_version AS later_version, count(*) AS shared_ids,
           l.size AS later_ids
    FROM ids e JOIN ids l ON e.transaction_id = l.transaction_id AND e.batch_version < l.batch_version
    GROUP BY ALL
    HAVING 2 * shared_ids >= later_ids
)
SELECT pairs.*, e.content IS NOT DISTINCT FROM l.content AS identical
FROM pairs
JOIN contents e ON e.batch_version = earlier_version
JOIN contents l ON l.batch_version = later_version
