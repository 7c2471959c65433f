WITH held AS (
    SELECT customer_id, count(*) AS subscriptions,
           count(*) FILTER (DATE '2026-06-30' BETWEEN start_date AND coalesce(end_date, 'infinity')) AS running
    FROM clean_subscriptions GROUP BY customer_id
),
booked AS (FROM transactions_clean JOIN clean_subscriptions USING (sub_id) WHERE tx_date <= DATE '2026-06-30')
SELECT customer_id, company_name, country, coalesce(held.subscriptions, 0) AS subscriptions,
       coalesce(running, 0) AS running_subscriptions,
       count(*) FILTER (status = 'Success') AS successes, count(*) FILTER (status = 'Failed') AS failures,
       count(*) FILTER (status = 'Refunded') AS refunds, max(tx_date) FILTER (status = 'Success') AS last_success_date,
       coalesce(sum(amount) FILTER (status = 'Success'), 0)::DECIMAL(18, 4) AS gross_spend,
       (gross_spend - coalesce(sum(amount) FILTER (status = 'Refunded'), 0))::DECIMAL(18, 4) AS net_spend
FROM clean_customers LEFT JOIN held USING (customer_id) LEFT JOIN booked USING (customer_id) GROUP BY ALL
