-- The subscriptions with a customer id and a proper period.
SELECT *, coalesce(end_date, DATE '2026-06-30') AS last_day FROM priced_subscriptions
WHERE customer_id IS NOT NULL AND start_date <= last_day
