WITH sides AS (
    SELECT issue_type, sub_id, tx_date, status, 'resolved' AS alone FROM findings
    UNION ALL
    SELECT 'subscription_end_before_start', sub_id, NULL, NULL, 'new' FROM merge_subscription_changes
    WHERE start_date > end_date
    UNION ALL
    SELECT 'subscription_missing_customer', sub_id, NULL, NULL, 'new'
    FROM merge_subscription_changes ANTI JOIN merge_customer_changes USING (customer_id)
    UNION ALL
    SELECT 'tx_missing_subscription', sub_id, tx_date, status, 'new'
    FROM merged_transactions ANTI JOIN merge_subscription_changes USING (sub_id)
    UNION ALL
    SELECT 'tx_outside_subscription_period', sub_id, tx_date, status, 'new'
    FROM merged_transactions JOIN merge_subscription_changes USING (sub_id)
    WHERE tx_date NOT BETWEEN start_date AND end_date
)
SELECT issue_type, sub_id, tx_date, status, if(count(*) = 2, 'open', min(alone)) AS state FROM sides GROUP BY ALL
