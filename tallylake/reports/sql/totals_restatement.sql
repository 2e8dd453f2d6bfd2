SELECT customer_id, transaction_date, o.cents / 100 AS old_total, n.cents / 100 AS new_total,
       coalesce(n.cents, 0) - coalesce(o.cents, 0) AS change_cents,
       CASE WHEN o.cents IS NULL THEN 'added' WHEN n.cents IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM (
    SELECT * FROM keyed_version_totals
    WHERE version = (SELECT max(batch_version) FROM lake_commits WHERE committed_at <= TIMESTAMP '2025-04-01')
) o
FULL JOIN keyed_totals n USING (customer_id, transaction_date)
WHERE transaction_date < DATE '2025-04-01' AND change_cents <> 0
