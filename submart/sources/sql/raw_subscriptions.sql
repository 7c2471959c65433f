FROM raw_subscriptions
