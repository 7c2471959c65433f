SELECT first(tx_id ORDER BY tx_number NULLS LAST, tx_id NULLS LAST) AS tx_id, sub_id, tx_date, status,
       count(*) AS deliveries, min(received_at) AS first_received_at
FROM typed_feed WHERE NOT unreadable GROUP BY sub_id, tx_date, status
