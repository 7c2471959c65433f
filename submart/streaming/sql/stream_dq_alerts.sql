SELECT delivery_id, issue_type, received_at, tx_id, sub_id
FROM (SELECT *, 'unreadable_tx_date' AS issue_type FROM typed_feed WHERE unreadable
      UNION ALL SELECT *, 'tx_missing_subscription' FROM typed_feed ANTI JOIN clean_subscriptions USING (sub_id)
      UNION ALL SELECT typed_feed.*, 'tx_outside_subscription_period'
      FROM typed_feed JOIN clean_subscriptions USING (sub_id) WHERE tx_date NOT BETWEEN start_date AND end_date)
