SELECT transactions_clean.*, if(tx_date < start_date, 'before', 'after') AS side,
       abs(tx_date - if(side = 'before', start_date, end_date))::INTEGER AS days_outside
FROM transactions_clean JOIN clean_subscriptions USING (sub_id) WHERE tx_date NOT BETWEEN start_date AND end_date
