-- The deliveries that are set aside, exactly as they came.
FROM raw_transaction_feed SEMI JOIN (FROM typed_feed WHERE unreadable) USING (delivery_id)
