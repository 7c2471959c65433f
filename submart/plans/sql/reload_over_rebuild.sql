SELECT sub_id, tx_date, status, min(tx_id) AS rebuild_tx_id,
       first(tx_id ORDER BY tx_number NULLS LAST, tx_id NULLS LAST) AS reload_tx_id
FROM typed_transactions WHERE origin = 'extract' AND (SELECT by_rebuild AND by_reload FROM extract_accepted)
GROUP BY sub_id, tx_date, status HAVING rebuild_tx_id IS DISTINCT FROM reload_tx_id
