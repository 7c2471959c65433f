-- The quality log, with the date and status that identify a flagged transaction.
SELECT 'subscription_end_before_start' AS issue_type, sub_id, NULL::VARCHAR AS customer_id, NULL::VARCHAR AS tx_id,
       format('end_date {} < start_date {}', end_date, start_date) AS details,
       NULL::DATE AS tx_date, NULL::VARCHAR AS status
FROM clean_subscriptions WHERE start_date > end_date
UNION ALL BY NAME
SELECT 'subscription_missing_customer' AS issue_type, sub_id, customer_id, 'customer_id not in customers' AS details
FROM clean_subscriptions ANTI JOIN clean_customers USING (customer_id)
UNION ALL BY NAME
SELECT 'tx_missing_subscription' AS issue_type, *, 'sub_id not in subscriptions' AS details
FROM transactions_clean ANTI JOIN clean_subscriptions USING (sub_id)
UNION ALL BY NAME
SELECT 'tx_outside_subscription_period' AS issue_type, transactions_clean.*,
       format('tx_date {} outside sub period', tx_date) AS details
FROM transactions_clean JOIN clean_subscriptions USING (sub_id) WHERE tx_date NOT BETWEEN start_date AND end_date
