SELECT date_trunc('month', tx_date)::DATE AS month_start, plan_type,
       count(*) FILTER (status = 'Success') AS successes, count(*) FILTER (status = 'Failed') AS failures,
       count(*) FILTER (status = 'Refunded') AS refunds, count(*) - successes - failures - refunds AS others,
       coalesce(sum(amount) FILTER (status = 'Success'), 0)::DECIMAL(18, 4) AS collected,
       coalesce(sum(amount) FILTER (status = 'Refunded'), 0)::DECIMAL(18, 4) AS refunded,
       failures / nullif(successes + failures, 0) AS failure_rate
FROM transactions_clean JOIN clean_subscriptions USING (sub_id) WHERE tx_date IS NOT NULL GROUP BY 1, 2
