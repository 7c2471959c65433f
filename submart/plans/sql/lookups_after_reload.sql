FROM (
    SELECT 'customer' AS lookup, sub_id, NULL::VARCHAR AS tx_id FROM clean_subscriptions
    WHERE customer_id = 'CU-1000000'
    UNION ALL SELECT 'period', sub_id, NULL FROM clean_subscriptions
    WHERE date_trunc('month', start_date) = DATE '2026-01-01' AND end_date <= DATE '2026-06-30'
    UNION ALL SELECT 'subscription_status', sub_id, tx_id FROM transactions_clean
    WHERE sub_id = 'SB-10000000' AND status = 'Success'
    UNION ALL SELECT 'date', sub_id, tx_id FROM transactions_clean
    WHERE date_trunc('month', tx_date) = DATE '2026-06-01'
    UNION ALL SELECT 'issue_type', sub_id, tx_id FROM findings WHERE issue_type = 'tx_missing_subscription'
)
WHERE (SELECT by_rebuild AND by_reload FROM extract_accepted)
