FROM raw_transactions
