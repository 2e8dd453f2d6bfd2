SELECT plain AS transaction_id, count(DISTINCT spelling) AS spellings, count(*) AS copies
FROM (SELECT lower(trim(transaction_id, ' ')) AS plain, transaction_id AS spelling FROM current_rows)
GROUP BY plain
HAVING spellings > 1
