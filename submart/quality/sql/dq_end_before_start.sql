SELECT sub_id, start_date, end_date, (start_date - end_date)::INTEGER AS days_reversed, details,
       sub_id IN (SELECT sub_id FROM active_months) AS counts_in_mrr
FROM findings JOIN clean_subscriptions USING (sub_id) WHERE issue_type = 'subscription_end_before_start'
