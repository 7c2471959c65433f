SELECT sub_id, company_name, country,
       (coalesce(end_date, DATE '2026-06-30') - start_date)::INTEGER AS subscription_duration_days,
       count(*) FILTER (status = 'Success' AND tx_date BETWEEN start_date AND coalesce(end_date, 'infinity'))
           AS total_successful_payments
FROM clean_subscriptions LEFT JOIN clean_customers USING (customer_id) LEFT JOIN transactions_clean USING (sub_id)
GROUP BY ALL
