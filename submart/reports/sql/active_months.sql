-- One row per subscription and calendar month that it touches.
SELECT *, unnest(generate_series(
    date_trunc('month', start_date), date_trunc('month', coalesce(end_date, DATE '2026-06-30')), INTERVAL 1 MONTH
))::DATE AS month_start
FROM priced_subscriptions
