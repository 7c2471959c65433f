WITH subjects AS (
    SELECT unnest(['subscription_end_before_start', 'subscription_missing_customer']) AS issue_type,
           sub_id, NULL::DATE AS tx_date, NULL::VARCHAR AS status, start_date AS day
    FROM clean_subscriptions
    UNION ALL
    SELECT unnest(['tx_missing_subscription', 'tx_outside_subscription_period']), sub_id, tx_date, status, tx_date
    FROM transactions_clean
)
SELECT s.issue_type, date_trunc('month', day)::DATE AS month_start,
       count(*) AS checked, count(details) AS flagged, flagged / checked AS rate
FROM subjects s
LEFT JOIN findings i ON s.issue_type = i.issue_type AND s.sub_id IS NOT DISTINCT FROM i.sub_id
    AND s.tx_date IS NOT DISTINCT FROM i.tx_date AND s.status IS NOT DISTINCT FROM i.status
GROUP BY 1, 2
