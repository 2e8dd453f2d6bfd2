SELECT transaction_id, customer_id, amount, txn_ts, merchant, terminal.text AS terminal_no, channel.text AS channel
FROM delivered_lines l
JOIN headers h USING (file_id)
LEFT JOIN delivered_cells terminal ON terminal.line_id = l.line_id AND terminal.name = 'terminal_no'
LEFT JOIN delivered_cells channel ON channel.line_id = l.line_id AND channel.name = 'channel'
WHERE fault IS NULL AND h.names_differ AND list_contains(h.names, 'transaction_id')
UNION ALL
SELECT transaction_id, customer_id, amount, txn_ts, merchant, NULL, NULL FROM current_rows
