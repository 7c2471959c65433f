SELECT snapshot_date, sub_id, company_name, country,
       (least(end_date, snapshot_date) - start_date)::INTEGER AS subscription_duration_days,
       count(*) FILTER (status = 'Success' AND tx_date BETWEEN start_date AND least(end_date, snapshot_date))
           AS total_successful_payments
FROM (SELECT *, last_day(make_date(2026, unnest(range(1, 7)), 1)) AS snapshot_date FROM clean_subscriptions)
LEFT JOIN clean_customers USING (customer_id) LEFT JOIN transactions_clean USING (sub_id)
WHERE start_date <= snapshot_date GROUP BY ALL
