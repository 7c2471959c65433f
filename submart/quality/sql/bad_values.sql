-- The values that a strict load objects to, in the extract, the feed and the logged inserts.
WITH offered AS (
    SELECT origin, 'customers' AS entity, 'signup_date' AS column_name, 'bad_date' AS rule, raw_signup_date AS value
    FROM typed_customers WHERE coalesce(op, 'insert') = 'insert' AND signup_date IS NULL
    UNION ALL SELECT origin, 'subscriptions', 'start_date', 'bad_date', raw_start_date
    FROM typed_subscriptions WHERE coalesce(op, 'insert') = 'insert' AND start_date IS NULL
    UNION ALL SELECT origin, 'subscriptions', 'end_date', 'bad_date', raw_end_date
    FROM typed_subscriptions
    WHERE coalesce(op, 'insert') = 'insert' AND end_date IS NULL AND trim(raw_end_date, ' ') <> ''
    UNION ALL SELECT origin, 'subscriptions', 'amount', 'bad_amount', raw_amount
    FROM typed_subscriptions WHERE coalesce(op, 'insert') = 'insert' AND amount IS NULL
    UNION ALL SELECT origin, 'transactions', 'tx_date', 'bad_date', raw_tx_date FROM typed_transactions WHERE unreadable
    UNION ALL SELECT origin, 'transactions', 'tx_id', 'number_too_large', tx_id
    FROM typed_transactions WHERE tx_number > '9223372036854775807'::BIGNUM
)
FROM offered WHERE value IS NOT NULL
