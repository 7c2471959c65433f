SELECT sub_id, tx_date, status, count(*) AS raw_rows, count(*) - 1 AS removed_rows,
       count(DISTINCT tx_id) AS distinct_tx_ids,
       first(tx_id ORDER BY tx_number NULLS LAST, tx_id NULLS LAST) AS kept_tx_id
FROM typed_transactions WHERE origin = 'extract' GROUP BY sub_id, tx_date, status HAVING count(*) > 1
