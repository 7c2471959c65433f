SELECT country, count(*) AS subscriptions, count(*) FILTER (total_successful_payments = 0) AS unpaid_subscriptions,
       sum(total_successful_payments)::BIGINT AS successful_payments,
       avg(subscription_duration_days) AS mean_duration_days, median(subscription_duration_days) AS median_duration_days
FROM dm_sales_performance GROUP BY country
