SELECT batch_version, column_name, min(text)[:32] AS lower_bound,
       CASE WHEN length(max(text)) > 32 THEN max(text)[:32] || chr(65533) ELSE max(text) END AS upper_bound,
       (length(max(text)) > 32) IS TRUE AS upper_cut
FROM (
    SELECT batch_version, unnest(['transaction_id', 'customer_id', 'merchant']) AS column_name,
           unnest([transaction_id, customer_id, merchant]) AS text
    FROM lake_commits LEFT JOIN lake_txns USING (batch_version)
)
GROUP BY ALL
