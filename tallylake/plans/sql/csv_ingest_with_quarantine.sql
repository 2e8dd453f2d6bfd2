SELECT line_id, file_id, 'stored' AS status, transaction_id, customer_id, amount, txn_ts, merchant, NULL AS raw_line
FROM delivered_rows
UNION ALL
SELECT line_id, file_id, CASE WHEN fits THEN fault ELSE 'bad_header' END, NULL, NULL, NULL, NULL, NULL, raw_line
FROM delivered_lines ANTI JOIN delivered_rows USING (line_id)
