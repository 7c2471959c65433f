SELECT min(tx_id) AS tx_id, sub_id, tx_date, status
FROM typed_transactions WHERE origin = 'extract' GROUP BY sub_id, tx_date, status
