SELECT m.*, CASE WHEN was_there IS NULL THEN 'inserted' WHEN m.tx_id IS DISTINCT FROM t.tx_id THEN 'replaced'
                 ELSE 'kept' END AS action
FROM merged_transactions m
LEFT JOIN (SELECT *, true AS was_there FROM transactions_clean) t ON m.sub_id IS NOT DISTINCT FROM t.sub_id
    AND m.tx_date IS NOT DISTINCT FROM t.tx_date AND m.status IS NOT DISTINCT FROM t.status
