SELECT first(tx_id ORDER BY tx_number NULLS LAST, tx_id NULLS LAST) AS tx_id, sub_id, tx_date, status
FROM typed_transactions WHERE origin = 'extract' GROUP BY sub_id, tx_date, status
