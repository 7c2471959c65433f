-- Each successful payment with its subscription.
SELECT priced_subscriptions.*, tx_date, date_trunc('month', tx_date)::DATE AS month_start
FROM transactions_clean JOIN priced_subscriptions USING (sub_id) WHERE status = 'Success'
