SELECT sub_id, customer_id, amount, count(*) FILTER (status = 'Success') AS successful_payments,
       (successful_payments * coalesce(amount, 0))::DECIMAL(18, 4) AS unattributed_spend
FROM clean_subscriptions ANTI JOIN clean_customers USING (customer_id) LEFT JOIN transactions_clean USING (sub_id)
GROUP BY sub_id, customer_id, amount
