SELECT mart.* REPLACE ((coalesce(end_date, DATE '2026-09-30') - start_date)::INTEGER AS subscription_duration_days)
FROM dm_sales_performance mart JOIN clean_subscriptions USING (sub_id)
WHERE (SELECT by_reload FROM extract_accepted)
