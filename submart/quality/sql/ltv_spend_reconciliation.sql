SELECT CASE WHEN s.sub_id IS NULL THEN 'no_subscription'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN tx_date IS NULL OR signup_date IS NULL THEN 'undated'
            WHEN last_day(tx_date) < signup_date THEN 'before_signup'
            WHEN tx_date > DATE '2026-06-30' THEN 'after_as_of'
            ELSE 'in_ltv'
       END AS bucket,
       date_trunc('month', tx_date)::DATE AS month_start, count(*) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(18, 4) AS spend
FROM transactions_clean t LEFT JOIN clean_subscriptions s ON s.sub_id = t.sub_id
LEFT JOIN clean_customers c ON c.customer_id = s.customer_id
WHERE status = 'Success' GROUP BY ALL
