SELECT issue_type, sub_id, customer_id, tx_id, details FROM findings
